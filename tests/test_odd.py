"""Jobs on tables with NULLs, repeated rows and repeated keys whose copies differ.

The reference SQL chooses between differing copies of a line by the same
rule as the jobs (most filled fields, then the greatest values), so the
results must agree exactly.
"""

import pytest

from metrotally.plans import analytics as A
from metrotally.plans import markers as M
from metrotally.plans import records as R
from metrotally.plans import yearly as Y
from tests.compare import assert_same_bag

CASES = [
    (R.ridership_clean, R.RIDERSHIP_CLEAN_SQL),
    (R.quarantine_bad_rows, R.QUARANTINE_BAD_ROWS_SQL),
    (R.ridership_quality_report, R.RIDERSHIP_QUALITY_REPORT_SQL),
    (R.duplicate_line_report, R.DUPLICATE_LINE_REPORT_SQL),
    (R.late_row_report, R.LATE_ROW_REPORT_SQL),
    (R.dense_index, R.DENSE_INDEX_SQL),
    (R.lenient_int_job, R.LENIENT_INT_SQL),
    (R.truthy_filter, R.TRUTHY_FILTER_SQL),
    (A.station_daily_totals, A.STATION_DAILY_TOTALS_SQL),
    (A.station_catalog, A.STATION_CATALOG_SQL),
    (A.peak_band_per_station, A.PEAK_BAND_PER_STATION_SQL),
    (M.summary_table_refresh, M.SUMMARY_TABLE_REFRESH_SQL),
    (Y.csv_load_positional, Y.CSV_LOAD_POSITIONAL_SQL),
    (Y.yearly_ridership_load, Y.YEARLY_RIDERSHIP_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd_dir, job, sql):
    assert assert_same_bag(job(spark, odd_dir), odd_dir, sql) > 0
