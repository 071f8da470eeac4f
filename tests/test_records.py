"""Jobs over the split ridership lines agree with their reference SQL."""

import pytest

from metrotally.plans import records as R
from tests.compare import assert_same_bag

CASES = [
    (R.ridership_clean, R.RIDERSHIP_CLEAN_SQL),
    (R.ridership_history_build, R.RIDERSHIP_HISTORY_BUILD_SQL),
    (R.duplicate_line_report, R.DUPLICATE_LINE_REPORT_SQL),
    (R.ridership_quality_report, R.RIDERSHIP_QUALITY_REPORT_SQL),
    (R.quarantine_bad_rows, R.QUARANTINE_BAD_ROWS_SQL),
    (R.late_row_report, R.LATE_ROW_REPORT_SQL),
    (R.load_transform, R.LOAD_TRANSFORM_SQL),
    (R.update_columns, R.UPDATE_COLUMNS_SQL),
    (R.strip_quotes, R.STRIP_QUOTES_SQL),
    (R.trim_spaces, R.TRIM_SPACES_SQL),
    (R.strip_separators, R.STRIP_SEPARATORS_SQL),
    (R.truthy_filter, R.TRUTHY_FILTER_SQL),
    (R.lenient_int_job, R.LENIENT_INT_SQL),
    (R.unpivot_bands, R.UNPIVOT_BANDS_SQL),
    (R.first_row, R.FIRST_ROW_SQL),
    (R.dense_index, R.DENSE_INDEX_SQL),
    (R.prefixed_id, R.PREFIXED_ID_SQL),
    (R.bulk_append, R.BULK_APPEND_SQL),
    (R.append_with_keys, R.APPEND_WITH_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    n = assert_same_bag(job(spark, small_dir), small_dir, sql)
    assert n > 0


def test_quarantine_passes_the_rest_on(spark, medium_dir, tmp_path):
    out = str(tmp_path / "q")
    bad = {(r.file_name, r.line_no) for r in R.quarantine_bad_rows(spark, medium_dir, out_dir=out).collect()}
    passed = {(r.file_name, r.line_no) for r in spark.read.parquet(f"{out}/passed").collect()}
    clean = {(r.file_name, r.line_no) for r in R.ridership_clean(spark, medium_dir).collect()}
    assert not (bad & passed)
    assert passed == clean - bad


def test_clean_reports_left_out_lines(spark, medium_dir, tmp_path):
    out = str(tmp_path / "clean")
    first = sorted(tuple(r) for r in R.ridership_clean(spark, medium_dir, out_dir=out).collect())
    left = {(r.file_name, r.reason): r.lines for r in spark.read.parquet(f"{out}/left_out").collect()}
    report = R.ridership_quality_report(spark, medium_dir).collect()
    for r in report:
        assert left[(r.file_name, "repeat")] == r.lines - r.distinct_lines
        assert left[(r.file_name, "bad_date")] == r.bad_date
    # A rerun into the same folder gives the same table.
    again = sorted(tuple(r) for r in R.ridership_clean(spark, medium_dir, out_dir=out).collect())
    assert again == first
