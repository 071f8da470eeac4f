"""Physical plans: no Python in the hot path, no single-task windows, pruned scans."""

import contextlib
import io

import pytest

from metrotally.plans import analytics as A
from metrotally.plans import records as R
from metrotally.plans import yearly as Y

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    A.station_daily_totals, A.station_monthly_totals, A.station_yearly_rank,
    A.peak_band_per_station, A.boarding_alighting_balance, A.weekday_band_profile,
    A.rolling_7day_riders, A.year_over_year_change, A.ridership_anomalies,
    A.station_name_variants, A.station_catalog, A.network_band_totals,
    A.total_reconciliation, A.busiest_day_per_year, A.band_share_by_station,
    A.weekend_weekday_ratio, R.late_row_report, R.duplicate_line_report,
    R.ridership_quality_report, R.unpivot_bands, R.load_transform, R.truthy_filter,
    Y.csv_load_positional, Y.csv_load_lenient,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_and_partitioned(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(R.strip_quotes(spark, small_dir))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "b05_06" not in schema and "total" not in schema
    assert "service_date" in schema and "direction" in schema


def test_cleaning_shuffles_raw_lines_once_before_deduplication(spark, small_dir):
    plan = _plan(A.station_daily_totals(spark, small_dir))
    # One exchange on the line key (shared by the de-duplication), one for the totals.
    assert plan.count("Exchange (") == 2
    assert "hashpartitioning(file_name" in plan


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_counts_of_a_line_share_one_expression(spark):
    from metrotally.operators.clean import typed_lines
    from metrotally.sources.tables import TABLES

    lines = spark.createDataFrame([], TABLES["ridership_rows"])
    assert _optimized(typed_lines(lines)).count("try_cast(") == 1
