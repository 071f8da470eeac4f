"""Station coordinate uploads: CP949 CSV files held as one row per line.

``upload_lines`` keeps every line's bytes.  Lines are decoded inside the
JVM with the Microsoft code page 949 (the only Java charset that decodes
every Hangul syllable of the files; the plain ``cp949`` alias resolves to
a different IBM code page), split into fields, and paired with the header
field at the same position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotally.functions import null_if_token, split_csv_fields, strip_padding, unquote_field
from metrotally.functions.numbers import is_boolean_text, is_grouped_decimal, is_grouped_integer
from metrotally.workspace import materialize

UPLOAD_CHARSET = "MS949"
REPLACEMENT_CHAR = "�"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow Java's full charset list and replace undecodable bytes with U+FFFD.

    Both settings must hold when the decoding action runs.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def decoded_upload_lines(upload_lines: DataFrame) -> DataFrame:
    """Each line decoded from CP949 without its trailing carriage return.

    ``bad_bytes`` marks lines with a byte sequence that did not decode (it
    became U+FFFD; the code page itself cannot produce that character).
    """
    enable_legacy_charsets(upload_lines.sparkSession)
    text = F.regexp_replace(F.decode(F.col("raw"), UPLOAD_CHARSET), "\r$", "")
    return upload_lines.select(
        "file_name", "line_no", text.alias("text"),
        (F.instr(text, REPLACEMENT_CHAR) > 0).alias("bad_bytes"),
    )


def _split(decoded: DataFrame) -> DataFrame:
    """One row per field: position from 1 and text with enclosing quotes removed."""
    fields = split_csv_fields(F.col("text"), skip_spaces=True)
    return decoded.select(
        "file_name", "line_no", "bad_bytes", F.posexplode(fields).alias("pos", "raw_field")
    ).select(
        "file_name", "line_no", "bad_bytes",
        (F.col("pos") + 1).cast("int").alias("field_no"),
        unquote_field("raw_field").alias("value"),
    )


def parsed_uploads(upload_lines: DataFrame) -> DataFrame:
    """Every line decoded and split once: (file_name, line_no, blank, bad_bytes, fields), stored for all that follows.

    Lines that are parsed already are returned as they are.
    """
    if "fields" in upload_lines.columns:
        return upload_lines
    raw_fields = split_csv_fields(F.col("text"), skip_spaces=True)
    return materialize(decoded_upload_lines(upload_lines).select(
        "file_name", "line_no", (F.col("text") == "").alias("blank"), "bad_bytes",
        F.transform(raw_fields, unquote_field).alias("fields")))


def header_positions(parsed: DataFrame) -> DataFrame:
    """(file_name, header, position) of parsed uploads: where each header name, without padding, first stands."""
    names = parsed.where(F.col("line_no") == 1).select("file_name", F.posexplode("fields").alias("position", "name"))
    return names.groupBy("file_name", strip_padding("name").alias("header")).agg(F.min("position").alias("position"))


def upload_headers(upload_lines: DataFrame) -> DataFrame:
    """Header fields (line 1) of each file exactly as decoded, padding kept."""
    decoded = decoded_upload_lines(upload_lines).where(F.col("line_no") == 1)
    return _split(decoded).select("file_name", F.col("field_no").alias("position"),
                                  F.col("value").alias("header"))


def stripped_headers(upload_lines: DataFrame) -> DataFrame:
    """Header names without surrounding white space (spaces, tabs, U+3000)."""
    return upload_headers(upload_lines).select(
        "file_name", "position", strip_padding("header").alias("header")
    )


def upload_fields(upload_lines: DataFrame) -> DataFrame:
    """One row per field of every data line, with the header at its position."""
    decoded = decoded_upload_lines(upload_lines).where(F.col("line_no") != 1)
    headers = upload_headers(upload_lines).withColumnRenamed("position", "field_no")
    return _split(decoded).join(headers, ["file_name", "field_no"], "left").select(
        "file_name", "line_no", "field_no", "header", "value", "bad_bytes"
    )


def null_token_fields(upload_lines: DataFrame) -> DataFrame:
    """Data fields with the usual missing-value tokens turned into NULL."""
    return upload_fields(upload_lines).select(
        "file_name", "line_no", "field_no", null_if_token("value").alias("value")
    )


def infer_column_types(upload_lines: DataFrame) -> DataFrame:
    """A type per column of each file, chosen from its values in one aggregate pass.

    bigint when every non-NULL value is a (grouped) integer, else double when
    every value is a (grouped) decimal, else boolean, else string; a column
    with no value is double.
    """
    values = null_token_fields(upload_lines).where(F.col("value").isNotNull())
    stats = values.groupBy("file_name", "field_no").agg(
        F.bool_and(is_grouped_integer("value")).alias("all_int"),
        F.bool_and(is_grouped_decimal("value")).alias("all_dec"),
        F.bool_and(is_boolean_text("value")).alias("all_bool"),
    )
    headers = stripped_headers(upload_lines).withColumnRenamed("position", "field_no")
    kind = (
        F.when(F.col("all_int").isNull(), "double")
        .when(F.col("all_int"), "bigint")
        .when(F.col("all_dec"), "double")
        .when(F.col("all_bool"), "boolean")
        .otherwise("string")
    )
    return headers.join(stats, ["file_name", "field_no"], "left").select(
        "file_name", "field_no", "header", kind.alias("inferred_type")
    )
