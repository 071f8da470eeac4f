"""Service-date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts found in the ridership exports, tried in this order.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{8}\z", "yyyyMMdd"),
    (r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z", "yyyy.MM.dd"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_service_date(c) -> Column:
    """Read cleaned date text as a real calendar date, else NULL.

    Only the listed layouts are accepted, and only real dates
    (``2015-02-30`` and ``0000-00-00`` give NULL).
    """
    col = _col(c)
    parsed = None
    for pattern, layout in DATE_LAYOUTS:
        attempt = F.when(col.rlike(pattern), F.try_to_date(col, layout))
        parsed = attempt if parsed is None else F.coalesce(parsed, attempt)
    return parsed


def year_after(c, prefix: str) -> Column:
    """The four digits that follow ``prefix`` in a file name, as an int."""
    digits = F.regexp_extract(_col(c), prefix + r"([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))
