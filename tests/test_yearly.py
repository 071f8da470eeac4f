"""The yearly CSV load and its table maintenance agree with their reference SQL."""

import pytest

from metrotally.plans import yearly as Y
from tests.compare import assert_same_bag

CASES = [
    (Y.csv_load_positional, Y.CSV_LOAD_POSITIONAL_SQL),
    (Y.csv_load_lenient, Y.CSV_LOAD_LENIENT_SQL),
    (Y.yearly_ridership_load, Y.YEARLY_RIDERSHIP_LOAD_SQL),
    (Y.year_partition_reload, Y.YEAR_PARTITION_RELOAD_SQL),
    (Y.truncate_year, Y.TRUNCATE_YEAR_SQL),
    (Y.drop_year, Y.DROP_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    n = assert_same_bag(job(spark, small_dir), small_dir, sql)
    assert n > 0
