"""The map service: station time-band summary, coordinates and map markers.

The served query joins the per-station, per-band summary to the coordinate
table on station number and turns each row into a marker.  The summary is
aggregated wide first (one row per station and name with 20 band sums) and
unpivoted afterwards, so the shuffle carries 20 times fewer rows.  Both
join sides are small relative to the ridership (one row per station and
band; one per station point); the join is left to adaptive execution, which
broadcasts a side only once its measured size is under the threshold.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from metrotally.bands import BAND_COLUMNS, KO_LATITUDE, KO_LONGITUDE, KO_STATION_NAME, KO_STATION_NO
from metrotally.operators.clean import clean_records, one_copy_per_line, station_records, typed_lines
from metrotally.operators.indexing import dense_index, prefixed_id
from metrotally.operators.reshape import unpivot_bands
from metrotally.operators import spread as spread_module
from metrotally.operators.spread import point_spread
from metrotally.plans.records import write_clean_records
from metrotally.plans.records_sql import BAND_STRUCTS_SQL, CLEAN_RECORDS_SQL, STATION_RECORDS_SQL, TYPED_SELECT_SQL
from metrotally.plans.tables import VersionedTable, read_if_exists
from metrotally.plans.uploads import COORDINATE_TABLE, coordinate_rows, run_requests
from metrotally.plans.yearly import CSV_LOAD_POSITIONAL_SQL
from metrotally.sources.files import ridership_files, upload_files
from metrotally.sources.ridership_csv import positional_fields
from metrotally.sources.tables import read_table
from metrotally.workspace import job_folder, materialize, ship_by_value

MARKER_PREFIX = "subway-"
SUMMARY_KEYS = ["station_no", "station_name", "band"]
SUMMARY_SCHEMA = "station_no int, station_name string, band string, riders bigint"
# Catalog name of the summary table the map query reads.
SUMMARY_TABLE = "station_timeband_summary"

# The map service's statement, over the summary and coordinate tables.
MAP_QUERY = (
    f"select s.`{KO_STATION_NAME}`, c.`{KO_LATITUDE}`, c.`{KO_LONGITUDE}` "
    f"from {SUMMARY_TABLE} as s join {COORDINATE_TABLE} as c "
    f"on s.`{KO_STATION_NO}` = c.`{KO_STATION_NO}`"
)


def _rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ridership_rows")


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Clean records of yearly CSV lines, one per line number; these files have no published total."""
    fields = positional_fields(lines).withColumn("total", F.lit(None).cast("string"))
    return typed_lines(one_copy_per_line(fields), file_prefix="subway_").where(F.col("service_date").isNotNull())


def timeband_summary(records: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Riders per station number, name and band label (NULL when every count is NULL).

    Records without a station number are left out; station 0 stays.
    """
    keys = (extra_keys or []) + ["station_no", "station_name"]
    wide = records.where(F.col("station_no").isNotNull()).groupBy(*keys).agg(
        *[F.sum(b).alias(b) for b in BAND_COLUMNS]
    )
    return unpivot_bands(wide, keys).select(*keys, "band", "riders")


def summary_table_refresh(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuild the station time-band summary table over all years; returns the table.

    The number of rows written is kept next to the table in ``report``.
    """
    out = folder or job_folder(spark, SUMMARY_TABLE)
    table = VersionedTable(f"{out}/table", name=SUMMARY_TABLE)
    observation = Observation("summary_write")
    summary = timeband_summary(clean_records(_rows(spark, source_dir)))
    table.replace(spark, summary.observe(observation, F.count(F.lit(1)).alias("rows")))
    spark.createDataFrame([(int(observation.get["rows"]),)], "rows_written bigint") \
        .write.mode("overwrite").parquet(f"{out}/report")
    return table.read(spark).select("station_no", "station_name", "band", "riders")


SUMMARY_TABLE_REFRESH_SQL = f"""
SELECT station_no, station_name, s.band AS band, CAST(sum(s.riders) AS BIGINT) AS riders
FROM (SELECT station_no, station_name, unnest({BAND_STRUCTS_SQL}) AS s
      FROM ({CLEAN_RECORDS_SQL}) WHERE station_no IS NOT NULL)
GROUP BY 1, 2, 3
"""


class SummaryStore:
    """The summary kept current part by part, a part being a file or a file year.

    ``ledger`` holds what every change added to each part, ``sums`` the summary
    in buckets of stations.  A change writes its signed rows and the new sums of
    the buckets that they touch, each in a folder of its own; one small file in
    ``log`` then makes both count.  A change that breaks off before leaves
    nothing but unused files, and no change reads earlier ones of other parts.
    Assumes a single writer at a time.
    """

    BUCKETS = 32

    def __init__(self, folder: str, part: str = "file_name"):
        self.folder = folder.rstrip("/")
        self.part = part

    def log(self, spark: SparkSession) -> DataFrame | None:
        """(change, folder, bucket, filled): the buckets that every finished change wrote."""
        return read_if_exists(spark, f"{self.folder}/log")

    def ledger(self, spark: SparkSession) -> DataFrame | None:
        """The signed rows of all finished changes, by part."""
        log = self.log(spark)
        if log is None:
            return None
        changes = [r.folder for r in log.select("folder").distinct().collect()]  # a row a change
        root = f"{self.folder}/ledger"
        return spark.read.option("basePath", root).parquet(*(f"{root}/change={c}" for c in changes))

    def buckets(self, spark: SparkSession) -> dict[int, str]:
        """Where the current sums of each bucket with rows lie."""
        log = self.log(spark)
        if log is None:
            return {}
        latest = log.groupBy("bucket").agg(F.max_by(F.struct("folder", "filled"), "change").alias("last")).select("bucket", "last.*")
        return {r.bucket: f"{self.folder}/sums/{r.folder}/bucket={r.bucket}" for r in latest.collect() if r.filled}

    def merge(self, spark: SparkSession, records: DataFrame) -> DataFrame:
        """Add the records' parts that are not merged yet; returns the summary."""
        ledger = self.ledger(spark)
        if ledger is not None:
            merged = ledger.select(F.col(self.part).alias("merged_part")).distinct()
            records = records.join(merged, records[self.part].eqNullSafe(merged["merged_part"]), "left_anti")
        return self.change(spark, self.signed(timeband_summary(records, [self.part])))

    def replace_part(self, spark: SparkSession, value: int | str, records: DataFrame) -> DataFrame:
        """Let ``records`` stand for everything merged before as part ``value``; returns the summary."""
        rows, ledger = self.signed(timeband_summary(records)), self.ledger(spark)
        if ledger is not None:
            held = ledger.where(F.col(self.part) == value)
            rows = rows.unionByName(held.select(*SUMMARY_KEYS, *((-F.col(c)).alias(c) for c in self.COUNTS)))
        net = self.total(rows).where("parts != 0 or counted != 0 or riders != 0")
        return self.change(spark, net.withColumn(self.part, F.lit(value)))

    COUNTS = ["riders", "counted", "parts"]

    @staticmethod
    def signed(summary: DataFrame) -> DataFrame:
        """Summary rows with how many parts have them, and how many of these with riders."""
        return summary.withColumns({"counted": F.col("riders").isNotNull().cast("long"), "parts": F.lit(1).cast("long")})

    def total(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SUMMARY_KEYS).agg(*(F.sum(c).alias(c) for c in self.COUNTS))

    def change(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """Add signed rows to the ledger and to the buckets of their stations; returns the summary."""
        name = uuid.uuid4().hex
        path = f"{self.folder}/ledger/change={name}"
        rows.write.partitionBy(self.part).parquet(path)
        written = read_if_exists(spark, path)
        if written is not None:
            bucket = F.pmod(F.xxhash64("station_no"), F.lit(self.BUCKETS)).cast("int")
            touched = [r.bucket for r in written.select(bucket.alias("bucket")).distinct().collect()]  # at most BUCKETS rows
            current = self.buckets(spark)
            sums = written.select(*SUMMARY_KEYS, *self.COUNTS)
            before = [current[b] for b in touched if b in current]
            if before:
                sums = sums.unionByName(spark.read.parquet(*before))
            self.total(sums).where("parts > 0").withColumn("riders", F.when(F.col("counted") > 0, F.col("riders"))).withColumn(
                "bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.folder}/sums/{name}")
            stored = read_if_exists(spark, f"{self.folder}/sums/{name}")
            filled = set() if stored is None else {r.bucket for r in stored.select("bucket").distinct().collect()}
            log = self.log(spark)
            number = 1 if log is None else log.agg(F.max("change")).first()[0] + 1
            spark.createDataFrame(
                [(number, name, b, b in filled) for b in touched], "change int, folder string, bucket int, filled boolean",
            ).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        self.publish(spark)
        return self.read(spark)

    def publish(self, spark: SparkSession) -> None:
        """Point the partitions of the catalog's summary table at the current buckets."""
        table = VersionedTable(self.folder, name=SUMMARY_TABLE)
        if spark.catalog.tableExists(SUMMARY_TABLE) and table.partition_columns(spark) != ["bucket"]:
            spark.sql(f"DROP TABLE {SUMMARY_TABLE}")  # only the entry: its files are not the catalog's
        spark.sql(f"CREATE TABLE IF NOT EXISTS {SUMMARY_TABLE} ({SUMMARY_SCHEMA}, bucket int) USING parquet "
                  f"PARTITIONED BY (bucket) LOCATION '{self.folder}/sums'")
        current = self.buckets(spark)
        known = {int(r.partition.split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {SUMMARY_TABLE}").collect()}
        for b in sorted(known | set(current)):
            partition = f"PARTITION (bucket={b})"
            if b not in current:
                spark.sql(f"ALTER TABLE {SUMMARY_TABLE} DROP {partition}")
            elif b in known:
                spark.sql(f"ALTER TABLE {SUMMARY_TABLE} {partition} SET LOCATION '{current[b]}'")
            else:
                spark.sql(f"ALTER TABLE {SUMMARY_TABLE} ADD {partition} LOCATION '{current[b]}'")
        spark.catalog.refreshTable(SUMMARY_TABLE)

    def read(self, spark: SparkSession) -> DataFrame:
        """The summary as it is now; later changes leave the returned rows alone."""
        current = self.buckets(spark)
        if not current:
            return spark.createDataFrame([], SUMMARY_SCHEMA)
        return spark.read.parquet(*current.values()).select(*SUMMARY_KEYS, "riders")


def summary_merge(spark: SparkSession, source_dir: str, folder: str | None = None,
                  repeat_first: int = 3) -> DataFrame:
    """Merge every file into an empty summary, then the first files again (no change)."""
    store = SummaryStore(folder or job_folder(spark, "summary_merge"))
    rows = _rows(spark, source_dir)
    store.merge(spark, clean_records(rows))
    # A few file names (not rows) come to the Spark driver; the filter reaches the scan.
    first = [r.file_name for r in
             rows.select("file_name").distinct().orderBy("file_name").limit(repeat_first).collect()]
    store.merge(spark, clean_records(rows.where(F.col("file_name").isin(first))))
    return store.read(spark)


SUMMARY_MERGE_SQL = SUMMARY_TABLE_REFRESH_SQL


def year_correction_refresh(spark: SparkSession, source_dir: str, folder: str | None = None,
                            year: int = 2016) -> DataFrame:
    """Replace one file year of the stored records by its newly delivered files and update the summary.

    Only that year's partition of the records is written again; the summary
    takes the difference between the old and the new records.
    """
    out = folder or job_folder(spark, "year_correction")
    write_clean_records(clean_records(_rows(spark, source_dir)), f"{out}/records")
    store = SummaryStore(f"{out}/summary", part="file_year")
    store.merge(spark, spark.read.parquet(f"{out}/records"))

    lines = read_table(spark, source_dir, "ridership_lines")
    delivered = lines.where(F.col("file_name").startswith(f"subway_{year}_"))
    # Read in full before the old partition goes.
    records = materialize(records_from_lines(delivered).drop("file_year"))
    records.write.mode("overwrite").parquet(f"{out}/records/file_year={year}")
    return store.replace_part(spark, year, records).select(*SUMMARY_KEYS, "riders")


YEAR_CORRECTION_REFRESH_SQL = f"""
WITH records AS (
    SELECT * FROM ({CLEAN_RECORDS_SQL}) WHERE file_year IS DISTINCT FROM 2016
    UNION ALL BY NAME
    SELECT * FROM (SELECT {TYPED_SELECT_SQL} FROM (
        SELECT DISTINCT *, NULL::VARCHAR AS total FROM ({CSV_LOAD_POSITIONAL_SQL}) WHERE file_name LIKE 'subway\\_2016\\_%' ESCAPE '\\'))
    WHERE service_date IS NOT NULL)
SELECT station_no, station_name, s.band AS band, CAST(sum(s.riders) AS BIGINT) AS riders
FROM (SELECT station_no, station_name, unnest({BAND_STRUCTS_SQL}) AS s FROM records WHERE station_no IS NOT NULL)
GROUP BY 1, 2, 3
"""


def _summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeband_summary(clean_records(_rows(spark, source_dir)))


def join_coordinates(summary: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Summary rows with each coordinate of their station; unmatched and NULL keys drop."""
    coords = coordinates.select(
        F.col("station_no").alias("_key"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
    ).where(F.col("_key").isNotNull())
    return summary.join(coords, summary["station_no"].cast("bigint") == coords["_key"]).drop("_key")


def station_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every summary row joined to its station's coordinates."""
    joined = join_coordinates(_summary(spark, source_dir), coordinate_rows(spark, source_dir))
    return joined.select("station_no", "station_name", "band", "riders", "lat", "lng")


def map_from_files(spark: SparkSession, ridership_path: str, upload_path: str, manifest: DataFrame,
                   folder: str | None = None) -> DataFrame:
    """The positioned summary rows of the map, from yearly CSV files and coordinate uploads on disk.

    Loads the records into a table partitioned by year and overwrites the
    summary and coordinate tables.  Requested files that are absent are
    skipped and listed in ``coordinate/skipped_files``.
    """
    out = folder or job_folder(spark, "map_from_files")
    write_clean_records(records_from_lines(ridership_files(spark, ridership_path)), f"{out}/records")
    summary = VersionedTable(f"{out}/summary", name=SUMMARY_TABLE)
    summary.replace(spark, timeband_summary(spark.read.parquet(f"{out}/records")))
    uploads = run_requests(spark, manifest, upload_files(spark, upload_path), f"{out}/coordinate")
    return join_coordinates(summary.read(spark), uploads.table.read(spark)).select(
        *SUMMARY_KEYS, "riders", "lat", "lng")


def service_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary with the column names that the service's statements use."""
    return _summary(spark, source_dir).select(
        F.col("station_no").alias(KO_STATION_NO), F.col("station_name").alias(KO_STATION_NAME), "band", "riders")


def service_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The summary and coordinate tables, with the column names that the service's statements use."""
    coords = coordinate_rows(spark, source_dir).select(
        F.col("station_no").alias(KO_STATION_NO), F.col("station_name").alias(KO_STATION_NAME),
        F.col("latitude").alias(KO_LATITUDE), F.col("longitude").alias(KO_LONGITUDE),
    )
    return {SUMMARY_TABLE: service_summary(spark, source_dir), COORDINATE_TABLE: coords}


def sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The map service's SQL text over the summary and coordinate tables."""
    return run_select(spark, MAP_QUERY, service_tables(spark, source_dir)).toDF("station_name", "latitude", "longitude")


def run_select(spark: SparkSession, statement: str, tables: dict[str, DataFrame], values: dict[str, Any] | None = None) -> DataFrame:
    """Run a caller's SELECT over ``tables``, whose names it uses like those of any table.

    The names hold for this statement alone, so tables and views of the same
    name that the caller has stay as they are.  ``:name`` in the statement
    stands for the entry ``name`` of ``values``.  Spark binds it after parsing,
    so no text in a value can become part of the statement.
    """
    text = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    names = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    return spark.sql(f"WITH {names} (\n{text}\n)", args=values, **tables)


def select_records(spark: SparkSession, statements: list[str], tables: dict[str, DataFrame]) -> DataFrame:
    """Every result row of every statement as a JSON object, NULL fields kept."""
    results = [
        run_select(spark, text, tables).select(
            F.lit(n).alias("statement_no"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))
        for n, text in enumerate(statements, 1)]
    return reduce(DataFrame.unionAll, results)


# Riders per station, stations without a full position, and how many stations the map lacks per band.
SERVICE_STATEMENTS = [
    f"select `{KO_STATION_NO}`, sum(riders) as `합계` from {SUMMARY_TABLE} group by `{KO_STATION_NO}`",
    f"select `{KO_STATION_NAME}`, `{KO_LATITUDE}`, `{KO_LONGITUDE}` from {COORDINATE_TABLE} "
    f"where `{KO_LATITUDE}` is null or `{KO_LONGITUDE}` is null",
    f"select s.band, count(distinct s.`{KO_STATION_NO}`) as n from {SUMMARY_TABLE} s left join {COORDINATE_TABLE} c "
    f"on s.`{KO_STATION_NO}` = c.`{KO_STATION_NO}` where c.`{KO_STATION_NO}` is null group by s.band",
]


def caller_select(spark: SparkSession, source_dir: str, statements: list[str] = SERVICE_STATEMENTS) -> DataFrame:
    """Run SELECT statements over the service's tables; every row as a record keyed by column name."""
    tables = {name: materialize(table) for name, table in service_tables(spark, source_dir).items()}
    return select_records(spark, statements, tables)


# How often a name occurs from a station number on, and its riders.
STATION_SEARCH = (
    f"select :name as name, count(*) as n, sum(riders) as riders from {SUMMARY_TABLE} "
    f"where `{KO_STATION_NAME}` = :name and `{KO_STATION_NO}` >= :lowest")
# Typed texts: plain names, one with a trailing ideographic space, two that try to change the statement, and none.
SEARCHES = [("한가람", 1), ("한가람", 151), ("한가람\u3000", 1), ("한가람' or '1'='1", 1), ("\\' or `역명` <> \":lowest\" -- ", 0), (None, 0)]


def bound_select(spark: SparkSession, source_dir: str, searches: list[tuple[str | None, int]] = SEARCHES) -> DataFrame:
    """Answer station searches by one statement that takes name and lowest number as bound values."""
    tables = {SUMMARY_TABLE: materialize(service_summary(spark, source_dir))}
    found = [
        run_select(spark, STATION_SEARCH, tables, {"name": name, "lowest": lowest}).select(
            F.lit(n).alias("search_no"), F.col("name").cast("string"), "n", "riders")
        for n, (name, lowest) in enumerate(searches, 1)]
    return reduce(DataFrame.unionAll, found)


def marker_records(spark: SparkSession, source_dir: str, prefix: str = MARKER_PREFIX) -> DataFrame:
    """The map query's rows as markers: gap-free id, position, title and the original fields."""
    rows = sql_query(spark, source_dir)
    order = [F.col(c).asc_nulls_first() for c in ("station_name", "latitude", "longitude")]
    numbered = dense_index(rows, order, "_idx")
    return numbered.select(
        prefixed_id("_idx", prefix).alias("id"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
        F.col("station_name").alias("title"), "station_name", "latitude", "longitude",
    )


def markers(summary: DataFrame, coordinates: DataFrame, prefix: str = MARKER_PREFIX) -> DataFrame:
    """Markers of every summary row at each of its station's coordinates."""
    joined = join_coordinates(summary, coordinates)
    order = [F.col(c).asc_nulls_first() for c in ("station_no", "station_name", "band", "lat", "lng")]
    numbered = dense_index(joined, order, "_idx")
    return numbered.select(
        prefixed_id("_idx", prefix).alias("id"), "lat", "lng",
        F.col("station_name").alias("title"), "station_name", "band", "riders",
    )


def station_markers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map markers with stable ids, exported as JSON Lines with NULL fields kept."""
    out = markers(_summary(spark, source_dir), coordinate_rows(spark, source_dir))
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(
        out_dir or job_folder(spark, "station_markers")
    )
    return out


# A map window: latitude and longitude ranges, edges included.
DEFAULT_WINDOW = (36.30, 36.45, 127.30, 127.50)


def markers_in_bounds(spark: SparkSession, source_dir: str, window=DEFAULT_WINDOW) -> DataFrame:
    """The map markers inside a map window (latitude and longitude ranges, edges included)."""
    lat_lo, lat_hi, lng_lo, lng_hi = window
    out = markers(_summary(spark, source_dir), coordinate_rows(spark, source_dir))
    return out.where(
        F.col("lat").between(lat_lo, lat_hi) & F.col("lng").between(lng_lo, lng_hi)
    )


def stations_without_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations with ridership but no coordinate, which the map silently drops."""
    # Aggregate per station first: the anti-join then sees one row per
    # station, whatever share of the records a station holds.
    per_station = station_records(_rows(spark, source_dir)).groupBy("station_no").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("station_name").alias("names")
    )
    coords = coordinate_rows(spark, source_dir).where(F.col("station_no").isNotNull()) \
        .select(F.col("station_no").alias("_key")).distinct()
    return per_station.join(
        coords, per_station["station_no"].cast("bigint") == coords["_key"], "left_anti"
    )


def coordinate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations with several coordinate rows and the largest distance between their points."""
    coords = coordinate_rows(spark, source_dir).where(F.col("station_no").isNotNull())
    counts = coords.groupBy("station_no").agg(F.count(F.lit(1)).alias("rows_n")) \
        .where(F.col("rows_n") >= 2)
    # Distinct points first: repeated rows collapse before any per-group work.
    points = (
        coords.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("station_no", "latitude", "longitude").distinct()
        .join(counts.select("station_no"), "station_no", "left_semi")
    )
    ship_by_value(spread_module)
    n_points = points.groupBy("station_no").agg(F.count(F.lit(1)).alias("points"))
    spread = point_spread(points)
    return counts.join(n_points, "station_no", "left").join(spread, "station_no", "left").select(
        "station_no", "rows_n",
        F.coalesce("points", F.lit(0).cast("bigint")).alias("points"), "max_m",
    )


# Reference SQL over the summary, given the coordinate table as a view ``coordinate``
# with columns station_no, station_name, latitude, longitude.
STATION_COORDINATES_GIVEN_COORDS_SQL = f"""
WITH s AS ({SUMMARY_TABLE_REFRESH_SQL})
SELECT s.station_no, s.station_name, s.band, s.riders, c.latitude AS lat, c.longitude AS lng
FROM s JOIN coordinate c ON CAST(s.station_no AS BIGINT) = c.station_no
"""

STATIONS_WITHOUT_COORDINATES_GIVEN_COORDS_SQL = f"""
SELECT station_no, count(*) AS records, count(DISTINCT station_name) AS names
FROM ({STATION_RECORDS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM coordinate c WHERE c.station_no = CAST(r.station_no AS BIGINT))
GROUP BY station_no
"""
