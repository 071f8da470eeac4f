"""Wide-to-long reshaping of the band columns and stacking of years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotally.bands import BAND_COLUMNS, BAND_LABELS


def unpivot_bands(wide: DataFrame, ids: list[str], value_name: str = "riders",
                  bands=BAND_COLUMNS) -> DataFrame:
    """One row per band: ``band`` holds the header label, NULL counts are kept.

    Runs as a single Expand inside the scan's stage; no shuffle.
    """
    labels = dict(zip(BAND_COLUMNS, BAND_LABELS))
    values = [F.col(b).alias(labels[b]) for b in bands]
    return wide.unpivot(ids, values, "band", value_name)


def row_total(wide: DataFrame, name: str = "total", bands=BAND_COLUMNS) -> DataFrame:
    """Add the row total of the bands, a NULL band counting as 0."""
    total = F.lit(0).cast("bigint")
    for b in bands:
        total = total + F.coalesce(F.col(b), F.lit(0))
    return wide.withColumn(name, total)


def union_years(frames: dict[int, DataFrame], year_col: str = "year") -> DataFrame:
    """Stack yearly frames whose columns may differ, tagging each with its year.

    Columns missing from a year are NULL there.
    """
    tagged = [df.withColumn(year_col, F.lit(int(y))) for y, df in sorted(frames.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
