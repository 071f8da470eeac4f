"""Invariants: riders are conserved, cleaning is idempotent, join sizes add up,
results do not depend on the partition count."""

from collections import Counter

from pyspark.sql import functions as F

from metrotally.bands import BAND_COLUMNS
from metrotally.functions import clean_key, strip_quotes
from metrotally.operators.clean import clean_records
from metrotally.plans import analytics as A
from metrotally.plans import markers as M
from metrotally.plans import records as R
from metrotally.plans.uploads import coordinate_rows
from metrotally.sources.tables import read_table


def test_riders_conserved_through_unpivot_and_summary(spark, medium_dir):
    records = clean_records(read_table(spark, medium_dir, "ridership_rows"))
    band_total = records.select(sum(F.coalesce(F.sum(b), F.lit(0)) for b in BAND_COLUMNS)).first()[0]
    long_total = R.unpivot_bands(spark, medium_dir).agg(F.sum("riders")).first()[0]
    named = records.where(F.col("station_no").isNotNull())
    named_total = named.select(sum(F.coalesce(F.sum(b), F.lit(0)) for b in BAND_COLUMNS)).first()[0]
    summary_total = M.summary_table_refresh(spark, medium_dir).agg(F.sum("riders")).first()[0]
    assert long_total == band_total
    assert summary_total == named_total


def test_cleaning_is_idempotent(spark, small_dir):
    rows = read_table(spark, small_dir, "ridership_rows")
    once = rows.select(*[clean_key(c).alias(c) for c in ("service_date", "station_name", "direction")])
    twice = once.select(*[clean_key(c).alias(c) for c in once.columns])
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    updated = R.update_columns(spark, small_dir)
    again = updated.withColumns({band: strip_quotes(band) for band in BAND_COLUMNS})
    assert Counter(map(tuple, updated.collect())) == Counter(map(tuple, again.collect()))


def test_join_size_is_sum_of_key_products(spark, medium_dir):
    summary = M.summary_table_refresh(spark, medium_dir)
    coords = coordinate_rows(spark, medium_dir)
    left = Counter(r.station_no for r in summary.collect() if r.station_no is not None)
    right = Counter(r.station_no for r in coords.collect() if r.station_no is not None)
    expected = sum(n * right[k] for k, n in left.items())
    assert M.station_coordinates(spark, medium_dir).count() == expected


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(Counter(map(tuple, A.station_daily_totals(spark, small_dir).collect())))
            results.append(Counter(map(tuple, R.dense_index(spark, small_dir).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2]
    assert results[1] == results[3]
