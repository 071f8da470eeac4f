"""Ridership analyses agree with their reference SQL on the raw tables."""

import pytest

from metrotally.plans import analytics as A
from metrotally.plans import records as R
from tests.compare import assert_same_bag

CASES = [
    (A.station_daily_totals, A.STATION_DAILY_TOTALS_SQL),
    (A.station_monthly_totals, A.STATION_MONTHLY_TOTALS_SQL),
    (A.station_yearly_rank, A.STATION_YEARLY_RANK_SQL),
    (A.boarding_alighting_balance, A.BOARDING_ALIGHTING_BALANCE_SQL),
    (A.year_over_year_change, A.YEAR_OVER_YEAR_CHANGE_SQL),
    (A.rolling_7day_riders, A.ROLLING_7DAY_RIDERS_SQL),
    (A.busiest_day_per_year, A.BUSIEST_DAY_PER_YEAR_SQL),
    (A.peak_band_per_station, A.PEAK_BAND_PER_STATION_SQL),
    (A.band_share_by_station, A.BAND_SHARE_BY_STATION_SQL),
    (A.network_band_totals, A.NETWORK_BAND_TOTALS_SQL),
    (A.weekday_band_profile, A.WEEKDAY_BAND_PROFILE_SQL),
    (A.ridership_anomalies, A.RIDERSHIP_ANOMALIES_SQL),
    (A.total_reconciliation, A.TOTAL_RECONCILIATION_SQL),
    (A.station_name_variants, A.STATION_NAME_VARIANTS_SQL),
    (A.station_catalog, A.STATION_CATALOG_SQL),
    (A.weekend_weekday_ratio, A.WEEKEND_WEEKDAY_RATIO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    n = assert_same_bag(job(spark, medium_dir), medium_dir, sql)
    assert n > 0


def test_jobs_read_the_written_clean_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "clean")
    R.ridership_clean(spark, small_dir, out_dir=out)
    table = spark.read.parquet(f"{out}/records")
    for job, sql in CASES:
        assert_same_bag(job(spark, small_dir, records=table), small_dir, sql)
