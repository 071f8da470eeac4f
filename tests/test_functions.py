"""Column expressions on small invented values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from metrotally.functions import (
    clean_key,
    count_to_bigint,
    grouped_to_bigint,
    grouped_to_double,
    leading_number,
    lenient_int,
    null_if_token,
    parse_service_date,
    split_csv_fields,
    strip_padding,
    strip_quotes,
    strip_separators,
    trim_spaces,
    unquote_field,
)


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    values = ["0150", " 150 ", "150-1", "12abc", "abc", "1.5", "-1.5", "1,234",
              "99999999999", "-99999999999", '"150"', "", None, ".5", "1e3", "+7"]
    assert _apply(spark, values, lenient_int) == [
        150, 150, 150, 12, 0, 2, -2, 1, 2147483647, -2147483648, 0, 0, None, 1, 1000, 7]


def test_truthy_leading_number(spark):
    values = ["2015-01-01", "20150101", " 2015.01.02", ".5", '"2015-01-01"', "날짜", "합계",
              "0000-00-00", "-0", "", None, "01/02/2015", "12x"]
    truthy = _apply(spark, values, lambda c: leading_number(c) != 0)
    assert truthy == [True, True, True, True, False, False, False, False, False, False, None, True, True]


def test_service_dates(spark):
    values = ["2015-01-01", "20150102", "2015.01.03", "2015-02-30", "0000-00-00", "2015-1-5",
              "2015-01-01x", None, "합계"]
    assert _apply(spark, values, parse_service_date) == [
        dt.date(2015, 1, 1), dt.date(2015, 1, 2), dt.date(2015, 1, 3), None, None, None, None, None, None]


def test_counts(spark):
    values = ['"1,234"', " 12 ", "", " ", "NA", "NULL", "-", "12x", None, "0", "12345678901234567890",
              "9223372036854775807"]
    assert _apply(spark, values, count_to_bigint) == [
        1234, 12, None, None, None, None, None, None, None, 0, None, 9223372036854775807]


def test_key_cleaning_keeps_tabs_and_ideographic_space(spark):
    values = [' " 서울역 " ', "\t역", "역　", "a\"b", "   ", None]
    assert _apply(spark, values, clean_key) == ["서울역", "\t역", "역　", "ab", "", None]
    assert _apply(spark, ["  a b  "], trim_spaces) == ["a b"]
    assert _apply(spark, ['"1,234"'], strip_separators) == ['"1234"']
    assert _apply(spark, ['a"b"'], strip_quotes) == ["ab"]
    assert _apply(spark, [" 역번호 ", "위도　", "\tx\t"], strip_padding) == ["역번호", "위도", "x"]


def test_null_tokens_exact(spark):
    values = ["", "NA", "n/a", "NaN", "Null", " NA", "-", "x"]
    assert _apply(spark, values, null_if_token) == [None, None, None, None, "Null", " NA", "-", "x"]


def test_grouped_numbers(spark):
    values = ["1,234", "-7", "+3", "1D", "1,234.5", "x", None]
    assert _apply(spark, values, grouped_to_bigint) == [1234, -7, 3, None, None, None, None]
    assert _apply(spark, values, grouped_to_double) == [1234.0, -7.0, 3.0, None, 1234.5, None, None]


def test_commas_inside_enclosures_do_not_split(spark):
    long_text = "x," * 50_000
    lines = ['"a,b" ,c', '"a,b"x,"c""d,e"\t,f', '"a,b', 'a"b,c"', '"a,b" "c,d",e', f'1,"{long_text}" ,2']
    assert _apply(spark, lines, split_csv_fields) == [
        ['"a,b" ', "c"], ['"a,b"x', '"c""d,e"\t', "f"], ['"a', "b"], ['a"b', 'c"'], ['"a,b" "c', 'd"', "e"],
        ["1", f'"{long_text}" ', "2"]]


def test_csv_fields(spark):
    lines = ['a,b,"c,d",,"x""y"', "a", "a,", '"a"x,b', 'x, "q,r", s']
    fields = _apply(spark, lines, split_csv_fields)
    assert fields == [["a", "b", '"c,d"', "", '"x""y"'], ["a"], ["a", ""], ['"a"x', "b"],
                      ["x", ' "q', 'r"', " s"]]
    skipped = _apply(spark, lines[-1:], lambda c: split_csv_fields(c, skip_spaces=True))
    assert skipped == [["x", '"q,r"', "s"]]
    assert _apply(spark, ['"a""b"', '"a"x', "plain", '""'], unquote_field) == ['a"b', '"a"x', "plain", ""]
