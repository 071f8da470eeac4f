"""Approximate statistics stay within their stated error bounds."""

import math
from collections import defaultdict

from metrotally.plans import sketches as S
from tests.compare import assert_same_bag, duckdb_rows


def test_distinct_stations_within_bound(spark, medium_dir):
    got = {r.service_date: r.stations for r in S.approx_distinct_stations(spark, medium_dir).collect()}
    _, exact = duckdb_rows(medium_dir, S.EXACT_DISTINCT_STATIONS_SQL)
    exact = dict(exact)
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n), (day, got[day], n)


def test_quantiles_have_allowed_ranks(spark, medium_dir):
    got = {r.station_no: r for r in S.approx_band_quantiles(spark, medium_dir).collect()}
    _, daily = duckdb_rows(medium_dir, S.DAILY_RIDERS_SQL)
    per_station = defaultdict(list)
    for station, _, riders in daily:
        per_station[station].append(riders)
    assert set(got) == set(per_station)
    for station, values in per_station.items():
        values.sort()
        days = len(values)
        row = got[station]
        assert row.days == days
        slack = max(1, 0.01 * days)
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * days)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (station, q, v)


def test_heavy_hitters_match_exact_threshold(spark, medium_dir):
    assert_same_bag(S.heavy_hitter_stations(spark, medium_dir), medium_dir, S.HEAVY_HITTER_STATIONS_SQL)
