"""Reference SQL (DuckDB dialect) for the clean ridership records.

The tests run this SQL over the raw tables and compare it with the Spark
jobs.  ``CLEAN_RECORDS_SQL`` is a table expression other statements embed
as ``records``; ``STATION_RECORDS_SQL`` keeps the records that name a
station.
"""

from metrotally.bands import BAND_COLUMNS, BAND_LABELS

_LEADING_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def _key(c: str) -> str:
    return f"trim(replace({c}, '\"', ''), ' ')"


def _count(c: str) -> str:
    t = f"trim(replace(replace({c}, ',', ''), '\"', ''), ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def leading_number_sql(text: str) -> str:
    """The leading number of a text as a double, 0 when there is none."""
    return f"coalesce(TRY_CAST(regexp_extract({text}, '{_LEADING_NUMBER}', 1) AS DOUBLE), 0)"


LEADING_NUMBER_SQL = _LEADING_NUMBER


def lenient_int_sql(text: str) -> str:
    """Leading number rounded half away from zero and clamped to int; NULL stays NULL."""
    return _lenient_int(text)


def _lenient_int(text: str) -> str:
    num = leading_number_sql(text)
    return (
        f"CASE WHEN {text} IS NULL THEN NULL ELSE "
        f"CAST(least(greatest(round({num}), -2147483648), 2147483647) AS INTEGER) END"
    )


def _date(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({text}, '[0-9]{{8}}') "
        f"THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({text}, '[0-9]{{4}}\\.[0-9]{{2}}\\.[0-9]{{2}}') "
        f"THEN CAST(try_strptime({text}, '%Y.%m.%d') AS DATE) END"
    )


_BANDS = ", ".join(f"{_count(b)} AS {b}" for b in BAND_COLUMNS)
# Select list typing one raw line (reads the raw columns of ridership_rows).
TYPED_SELECT_SQL = f"""
       file_name, line_no,
       TRY_CAST(regexp_extract(file_name, 'ridership_([0-9]{{4}})', 1) AS INTEGER) AS file_year,
       {_date(_key('service_date'))} AS service_date,
       {_lenient_int(_key('station_no'))} AS station_no,
       {_key('station_name')} AS station_name,
       {_key('direction')} AS direction,
       {_BANDS},
       {_count('total')} AS total
"""

_RAW = ["service_date", "station_no", "station_name", "direction", *BAND_COLUMNS, "total"]

# One copy of every raw line: most non-NULL columns, then the greatest values
# in table order (NULL below any value).
CHOSEN_LINES_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY file_name, line_no
      ORDER BY {" + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _RAW)} DESC,
               {", ".join(f"{c} DESC NULLS LAST" for c in _RAW)}) AS _rn
  FROM ridership_rows
) WHERE _rn = 1
"""

# One record per distinct (file_name, line_no) with a real service date.
CLEAN_RECORDS_SQL = f"""
SELECT * FROM (SELECT {TYPED_SELECT_SQL} FROM ({CHOSEN_LINES_SQL})) WHERE service_date IS NOT NULL
"""

STATION_RECORDS_SQL = f"""
SELECT * FROM ({CLEAN_RECORDS_SQL}) WHERE station_no IS NOT NULL AND station_no <> 0
"""

# Sum of the 20 bands of a record with NULL as 0.
RIDERS_SQL = " + ".join(f"coalesce({b}, 0)" for b in BAND_COLUMNS)

# The 20 bands of a row as a list of (band label, riders) structs, for unnest().
BAND_STRUCTS_SQL = "[" + ", ".join(
    f"struct_pack(band := '{label}', riders := {b})"
    for b, label in zip(BAND_COLUMNS, BAND_LABELS)
) + "]"
