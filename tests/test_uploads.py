"""Coordinate uploads against a plain-Python reading of the same files.

The reference below decodes each line with Python's CP949 codec and splits
it with a small hand-written tokenizer; the Spark jobs must agree with it
on the sample tables and on invented edge cases.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metrotally.functions.text import NULL_TOKENS
from metrotally.plans import uploads as U

TARGETS = ["역번호", "역명", "위도", "경도"]


def split_line(line: str, skip_space: bool = True) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        if skip_space:
            while i < n and line[i] == " ":
                i += 1
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            if j < n and (j + 1 == n or line[j + 1] == ","):
                fields.append("".join(buf))
                i = j + 1
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1


def read_files(source_dir: str) -> dict[str, dict[int, tuple[list[str], bool]]]:
    table = pq.read_table(Path(source_dir) / "upload_lines.parquet").to_pandas()
    files: dict = {}
    for r in table.itertuples():
        text = bytes(r.raw).decode("cp949", errors="replace")
        text = text[:-1] if text.endswith("\r") else text
        files.setdefault(r.file_name, {})[int(r.line_no)] = (text, "�" in text)
    return files


def strip_ws(s: str) -> str:
    return re.sub(r"^[\s　]+|[\s　]+$", "", s)


def expected_scan(source_dir):
    out = []
    for name, lines in read_files(source_dir).items():
        header = split_line(lines[1][0]) if 1 in lines else []
        for no, (text, bad) in lines.items():
            if no == 1 or text == "":
                continue
            for i, v in enumerate(split_line(text)):
                out.append((name, no, i + 1, header[i] if i < len(header) else None, v, bad))
    return out


def expected_audit(source_dir):
    files = read_files(source_dir)
    manifest = pq.read_table(Path(source_dir) / "upload_manifest.parquet").to_pandas()
    results = {}
    for rid, req in manifest.groupby("request_id"):
        unsafe = unknown = dup = False
        loaded = skipped = rows = 0
        for fname, pairs in req.groupby("file_name"):
            bad_path = fname.startswith("/") or ".." in fname
            unsafe |= bad_path
            dup |= pairs["target_col"].duplicated().any()
            if bad_path:
                continue
            if fname in files:
                loaded += 1
                headers = {strip_ws(h) for h in split_line(files[fname][1][0])}
                unknown |= not set(pairs["source_col"]) <= headers
                rows += sum(1 for no, (t, _) in files[fname].items() if no != 1 and t != "")
            else:
                skipped += 1
        reason = ("unsafe_path" if unsafe else "unknown_column" if unknown
                  else "duplicate_target" if dup else "no_file" if loaded == 0 else None)
        results[int(rid)] = (reason, loaded, skipped, 0 if reason else rows)
    return results


def test_scan_matches_python_reading(spark, medium_dir):
    got = Counter(tuple(r) for r in U.csv_scan_encoded(spark, medium_dir).collect())
    assert got == Counter(expected_scan(medium_dir))


def test_headers_stripped(spark, medium_dir):
    got = {(r.file_name, r.position): r.header for r in U.strip_headers(spark, medium_dir).collect()}
    files = read_files(medium_dir)
    exp = {(f, i + 1): strip_ws(h) for f, lines in files.items() for i, h in enumerate(split_line(lines[1][0]))}
    assert got == exp


def test_null_tokens(spark, medium_dir):
    got = Counter(tuple(r) for r in U.null_tokens(spark, medium_dir).collect())
    exp = Counter((f, n, i, None if v in NULL_TOKENS else v) for f, n, i, _, v, _ in expected_scan(medium_dir))
    assert got == exp


def test_request_audit(spark, medium_dir):
    got = {r.request_id: (r.reason, r.files_loaded, r.files_skipped, r.rows)
           for r in U.upload_request_audit(spark, medium_dir).collect()}
    assert got == expected_audit(medium_dir)


def _grouped_int(v):
    if v is None or v in NULL_TOKENS:
        return None
    v = v.strip(" ")
    return int(v.replace(",", "")) if re.fullmatch(r"[+-]?\d+(,\d+)*", v) else None


def _grouped_float(v):
    if v is None or v in NULL_TOKENS:
        return None
    v = v.strip(" ")
    pattern = r"[+-]?(?:\d+(?:,\d+)*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
    return float(v.replace(",", "")) if re.fullmatch(pattern, v) else None


def expected_coordinates(source_dir):
    files = read_files(source_dir)
    manifest = pq.read_table(Path(source_dir) / "upload_manifest.parquet").to_pandas()
    audit = expected_audit(source_dir)
    ok = manifest[manifest["request_id"].map(lambda r: audit[int(r)][0] is None)]
    if ok.empty:
        return []
    last = ok.sort_values(["requested_at", "request_id"]).iloc[-1]["request_id"]
    rows = []
    for fname, pairs in ok[ok["request_id"] == last].groupby("file_name"):
        if fname not in files:
            continue
        header = [strip_ws(h) for h in split_line(files[fname][1][0])]
        mapping = {t: header.index(s) for s, t in zip(pairs["source_col"], pairs["target_col"])}
        for no, (text, _) in sorted(files[fname].items()):
            if no == 1 or text == "":
                continue
            fields = split_line(text)

            def get(t):
                i = mapping.get(t)
                return fields[i] if i is not None and i < len(fields) else None

            name = get("역명")
            rows.append((_grouped_int(get("역번호")), None if name in NULL_TOKENS else name,
                         _grouped_float(get("위도")), _grouped_float(get("경도"))))
    return rows


def test_coordinate_upload(spark, medium_dir):
    got = Counter(tuple(r) for r in U.coordinate_upload(spark, medium_dir).collect())
    assert got == Counter(expected_coordinates(medium_dir))


def test_load_count_and_preview(spark, medium_dir):
    n = len(expected_coordinates(medium_dir))
    row = U.load_count(spark, medium_dir).first()
    assert row.rows_written == n and row.rows_read == n
    preview = [tuple(r) for r in U.preview(spark, medium_dir).collect()]

    def nulls_first(row):
        return tuple((x is not None, x) for x in row)

    assert preview == sorted(expected_coordinates(medium_dir), key=nulls_first)[:20]


# ---------------------------------------------------------------------------
# Invented uploads with the awkward cases.

def _write_source(folder: Path, files: dict[str, list[str]], manifest: list[tuple]) -> str:
    rows = []
    for name, lines in files.items():
        for no, text in enumerate(lines, start=1):
            rows.append((name, no, (text + "\r").encode("cp949")))
    pq.write_table(pa.table({
        "file_name": [r[0] for r in rows],
        "line_no": pa.array([r[1] for r in rows], pa.int32()),
        "raw": pa.array([r[2] for r in rows], pa.binary()),
    }), folder / "upload_lines.parquet")
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    pq.write_table(pa.table({
        "request_id": pa.array([m[0] for m in manifest], pa.int64()),
        "file_name": [m[1] for m in manifest],
        "pair_no": pa.array([m[2] for m in manifest], pa.int32()),
        "source_col": [m[3] for m in manifest],
        "target_col": [m[4] for m in manifest],
        "requested_at": pa.array([base + dt.timedelta(hours=m[0]) for m in manifest],
                                 pa.timestamp("us", tz="UTC")),
    }), folder / "upload_manifest.parquet")
    return str(folder)


@pytest.fixture()
def invented(tmp_path):
    # Invented station files for the test; names use rare syllables on purpose.
    files = {
        "a.csv": [" 번호 ,이름,y　,x", '"20,395", "똠방, 각하",36.5,127.1', '7,"a""b",NA,-', "9,햏,n/a,127.2"],
        "b.csv": ["lat,no,name,lng", "36.1,8,뷁,127.3"],
    }
    manifest = [
        (1, "a.csv", 1, "번호", "역번호"), (1, "a.csv", 2, "이름", "역명"),
        (1, "a.csv", 3, "y", "위도"), (1, "a.csv", 4, "x", "경도"),
        (2, "../a.csv", 1, "번호", "역번호"),
        (3, "b.csv", 1, "no", "역번호"), (3, "b.csv", 2, "name", "역명"), (3, "missing.csv", 1, "no", "역번호"),
        (4, "b.csv", 1, "nope", "역번호"),
        (5, "b.csv", 1, "no", "역번호"), (5, "b.csv", 2, "name", "역번호"),
        (6, "missing.csv", 1, "no", "역번호"),
        (7, "b.csv", 1, "lat", "경도"), (7, "b.csv", 2, "lng", "위도"), (7, "b.csv", 3, "no", "역번호"),
    ]
    return _write_source(tmp_path, files, manifest)


def test_invented_scan_keeps_rare_syllables(spark, invented):
    values = {(r.file_name, r.line_no, r.field_no): r.value for r in U.csv_scan_encoded(spark, invented).collect()}
    assert values[("a.csv", 2, 1)] == "20,395"
    assert values[("a.csv", 2, 2)] == "똠방, 각하"
    assert values[("a.csv", 3, 2)] == 'a"b'
    assert values[("a.csv", 4, 2)] == "햏"


def test_invented_audit_reasons(spark, invented):
    got = {r.request_id: (r.status, r.reason, r.files_loaded, r.files_skipped, r.rows)
           for r in U.upload_request_audit(spark, invented).collect()}
    assert got[1] == ("ok", None, 1, 0, 3)
    assert got[2][1] == "unsafe_path"
    assert got[3] == ("ok", None, 1, 1, 1)
    assert got[4][1] == "unknown_column"
    assert got[5][1] == "duplicate_target"
    assert got[6][1] == "no_file"
    assert got[7] == ("ok", None, 1, 0, 1)


def test_invented_last_request_swaps_columns(spark, invented):
    rows = [tuple(r) for r in U.coordinate_upload(spark, invented).collect()]
    # Request 7 maps lat to longitude and lng to latitude on purpose.
    assert rows == [(8, None, 127.3, 36.1)]


def test_invented_typing_and_tokens(spark, invented):
    ingested = U.typed_coordinates(U.ingest_requests(
        U.read_table(spark, invented, "upload_manifest"), U.read_table(spark, invented, "upload_lines")
    )).where("request_id = 1").drop("request_id")
    assert Counter(tuple(r) for r in ingested.collect()) == Counter([
        (20395, "똠방, 각하", 36.5, 127.1), (7, 'a"b', None, None), (9, "햏", None, 127.2),
    ])


def test_invented_rename_flags_duplicate_targets(spark, invented):
    ok = {(r.request_id, r.file_name): r.ok for r in U.rename_mapped(spark, invented).collect()}
    assert ok[(5, "b.csv")] is False and ok[(7, "b.csv")] is True


def test_invented_types_inferred(spark, invented):
    types = {(r.file_name, r.field_no): r.inferred_type for r in U.infer_numbers(spark, invented).collect()}
    assert types[("a.csv", 1)] == "bigint"
    assert types[("a.csv", 2)] == "string"
    assert types[("a.csv", 3)] == "double"
    assert types[("a.csv", 4)] == "string"


def test_invented_json_keeps_nulls(spark, invented):
    import json

    docs = [json.loads(r.json) for r in U.json_records(spark, invented).collect()]
    assert docs == [{"역번호": 8, "역명": None, "위도": 127.3, "경도": 36.1}]
