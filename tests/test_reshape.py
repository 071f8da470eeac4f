"""Band reshaping and the stacking of years with differing columns."""

from metrotally.bands import BAND_COLUMNS, BAND_LABELS
from metrotally.operators.reshape import row_total, union_years, unpivot_bands


def _wide(spark, rows, extra=""):
    schema = "k int, " + ", ".join(f"{b} bigint" for b in BAND_COLUMNS) + extra
    return spark.createDataFrame(rows, schema)


def test_unpivot_keeps_null_bands(spark):
    values = list(range(1, 21))
    values[3] = None
    long = unpivot_bands(_wide(spark, [(1, *values)]), ["k"]).collect()
    assert [r.band for r in long] == BAND_LABELS
    assert [r.riders for r in long] == values
    assert sum(r.riders or 0 for r in long) == sum(v for v in values if v is not None)


def test_row_total_counts_null_as_zero(spark):
    values = [10] * 20
    values[0] = None
    out = row_total(_wide(spark, [(1, *values), (2, *([None] * 20))])).collect()
    assert [r.total for r in out] == [190, 0]


def test_union_years_fills_missing_columns(spark):
    older = _wide(spark, [(1, *([1] * 20), 25)], ", total bigint")
    newer = _wide(spark, [(2, *([2] * 20))])
    stacked = {r.k: r for r in union_years({2016: older, 2017: newer}).collect()}
    assert stacked[1].year == 2016 and stacked[1].total == 25
    assert stacked[2].year == 2017 and stacked[2].total is None
