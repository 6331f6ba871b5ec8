"""Uploaded sheet files: the Spark parser against Python's csv module, and its edge cases."""

from __future__ import annotations

import csv
import datetime
import glob
import io
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellcohort.plans import files
from cellcohort.schema import SHEET_COLUMNS, SHEET_TYPES
from cellcohort.sources.csv_files import EmptyInputError, MissingColumnsError, read_csv, write_csv
from cellcohort.sources.sheet_files import SHEET_MISSING_TOKENS, file_errors, parse_files

FILES_DDL = "file_id bigint, file_name string, received_at timestamp, content string"


def _value(text: str, spark_type: str):
    if text in SHEET_MISSING_TOKENS:
        return None
    if spark_type in ("int", "bigint"):
        return int(float(text)) if "." in text else int(text)
    return text


def python_parse(file_id: int, content: str) -> tuple[list[tuple], tuple | None]:
    """Rows and error of one file, parsed with the csv module."""
    if content == "":
        return [], ("empty", None)
    text = content[1:] if content.startswith("﻿") else content
    parsed = [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]
    header = parsed[0] if parsed else []
    missing = [c for c in SHEET_COLUMNS if c not in header]
    if missing:
        return [], ("missing_columns", ",".join(missing))
    rows = []
    for n, fields in enumerate(parsed[1:], start=1):
        values = []
        for c in SHEET_COLUMNS:
            i = header.index(c)
            values.append(_value(fields[i], SHEET_TYPES[c]) if i < len(fields) else None)
        rows.append((file_id, n, *values))
    return rows, None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_csv_module(spark, data_root, scratch, folder):
    tables_dir = f"{data_root}/{folder}"
    want_rows, want_errors = [], []
    uploads = spark.read.parquet(f"{tables_dir}/sheet_files.parquet").collect()
    for f in uploads:
        rows, error = python_parse(f["file_id"], f["content"])
        want_rows += rows
        if error:
            want_errors.append((f["file_id"], f["file_name"], *error))
    got = files.ingest_sheet_files(spark, tables_dir, f"{scratch}/rows")
    assert got.columns == ["file_id", "row_no", *SHEET_COLUMNS]
    assert Counter(map(tuple, got.collect())) == Counter(want_rows)
    errors = files.sheet_file_errors(spark, tables_dir)
    assert sorted(map(tuple, errors.collect())) == sorted(want_errors)


def _uploads(spark, contents: list[str]):
    t = datetime.datetime(2025, 3, 1)
    return spark.createDataFrame(
        [(i + 1, f"upload{i + 1}.csv", t + datetime.timedelta(hours=i), c) for i, c in enumerate(contents)], FILES_DDL
    )


HEADER = ",".join(SHEET_COLUMNS)
# A made-up data line in the column order of HEADER.
LINE = "trialA,pat07,renal,58,M,tr4,n,vial3,tumor,14,5120,871,2304,96,640"


def test_edge_cases(spark):
    reordered = ",".join(reversed(SHEET_COLUMNS))
    reordered_line = ",".join(reversed(LINE.split(",")))
    contents = [
        "﻿" + HEADER + "\r\n" + LINE + "\r\n",  # byte-order mark and CRLF
        reordered + ",plate\n" + reordered_line + ",P7\n\n",  # other order, extra column, trailing blank line
        HEADER.replace(",monocyte", "") + "\n" + LINE.rsplit(",", 1)[0] + "\n",  # a count column missing
        HEADER.replace(",", ";") + "\n" + LINE.replace(",", ";") + "\n",  # semicolons
        "",  # zero bytes
        HEADER + "\n",  # header only
        HEADER + "\n" + LINE.replace("pat07", '"pat, ""07"""').replace(",58,", ",58.0,").replace(",14,", ",NA,") + "\n",
        HEADER + "\n" + LINE.replace("tr4", "none").replace(",n,", ",N/A,") + "\n" + LINE + "\n" + LINE + "\n",
    ]
    uploads = _uploads(spark, contents)
    rows = {(r["file_id"], r["row_no"]): r for r in parse_files(uploads).collect()}
    assert set(rows) == {(1, 1), (2, 1), (7, 1), (8, 1), (8, 2), (8, 3)}
    assert rows[(1, 1)]["monocyte"] == 640 and rows[(1, 1)]["project"] == "trialA"
    assert rows[(2, 1)]["project"] == "trialA" and rows[(2, 1)]["b_cell"] == 5120
    assert rows[(7, 1)]["subject"] == 'pat, "07"' and rows[(7, 1)]["age"] == 58
    assert rows[(7, 1)]["time_from_treatment_start"] is None
    assert rows[(8, 1)]["treatment"] == "none" and rows[(8, 1)]["response"] is None
    errors = {r["file_id"]: (r["error"], r["missing"]) for r in file_errors(uploads).collect()}
    assert errors == {
        3: ("missing_columns", "monocyte"),
        4: ("missing_columns", ",".join(SHEET_COLUMNS)),
        5: ("empty", None),
    }


def test_quoted_line_breaks_and_odd_fields_leave_other_rows_intact(spark):
    odd = [
        LINE.replace("pat07", '"pat\r\n07, left\nside"'),
        LINE.replace("pat07", '"' + '""' * 50_000 + '"'),
        LINE.replace("renal", '""').replace("pat07", '"a,""b"",c"'),
    ]
    contents = [HEADER + "\r\n" + "\r\n".join([LINE, line, LINE]) + "\r\n" for line in odd]
    want = [row for n, content in enumerate(contents, start=1) for row in python_parse(n, content)[0]]
    contents.append(HEADER + "\n" + LINE.replace(",58,", ",99999999999,") + "\n")
    rows = parse_files(_uploads(spark, contents)).collect()
    assert Counter(tuple(r) for r in rows if r["file_id"] < 4) == Counter(want) and len(want) == 9
    assert [r["age"] for r in rows if r["file_id"] == 4] == [None]


def test_quotes_anywhere_read_as_the_csv_module_reads_them(spark):
    # Made-up files: quotes at the start, inside and behind fields, doubled, never closed, and very many in one field.
    draw = random.Random(8)
    parts = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", "5", " ", "é"]
    contents = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(3000)]
    contents += ['5" tube,b\nc,d\ne,f', "x," + '"' * 100_000 + "\ny,z\n", 'x,"' + '""' * 100_000 + '"\ny,z', "x,a" + '"' * 99_999 + "\ny,z\n"]
    rows = [(k, "f", None, "project,subject\n" + c) for k, c in enumerate(contents)]
    found: dict[int, list] = {}
    for r in parse_files(spark.createDataFrame(rows, FILES_DDL), ["project", "subject"]).orderBy("file_id", "row_no").collect():
        found.setdefault(r.file_id, []).append((r.project, r.subject))
    csv.field_size_limit(10**7)
    for k, c in enumerate(contents):
        want = [[*f, ""][:2] for f in csv.reader(io.StringIO(c, newline="")) if f]
        assert found.get(k, []) == [tuple(_value(x, "string") for x in f) for f in want], repr(c[:200])


def _write_text(folder: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/input.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_headed_csv_errors_are_distinct(spark, scratch):
    empty = _write_text(f"{scratch}/empty", "")
    with pytest.raises(EmptyInputError):
        read_csv(spark, empty, ["sample"])
    semicolons = _write_text(f"{scratch}/semicolons", "sample;b_cell\ns1;10\n")
    with pytest.raises(MissingColumnsError):
        read_csv(spark, semicolons, ["sample", "b_cell"])
    assert issubclass(MissingColumnsError, KeyError)


def test_headed_csv_binds_by_name_and_maps_missing_tokens(spark, scratch):
    folder = _write_text(f"{scratch}/ok", 'b_cell,sample,note\n7.0,"s,1",none\nNA,s2,NULL\n')
    rows = read_csv(spark, folder, ["sample", "b_cell"], {"b_cell": "bigint"}).collect()
    got = sorted((r["sample"], r["b_cell"], r["note"]) for r in rows)
    assert got == [("s,1", 7, "none"), ("s2", None, None)]


def test_csv_roundtrip_writes_a_headed_file_and_reads_it_back(spark, data_root, scratch):
    out = f"{scratch}/frequencies"
    back = files.csv_roundtrip(spark, f"{data_root}/sf0.001", out)
    assert back.columns == ["sample", "total_count", "population", "count", "percentage"]
    parts = glob.glob(f"{out}/*.csv")
    assert parts
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "sample,total_count,population,count,percentage"


def test_written_text_reads_back_with_its_spaces(spark, scratch):
    rows = [(" s1 ", 1), ("\ts2\t", 2), ('say "s3", twice', 3), ("two\nlines", 4), ("", 5), (None, 6)]
    write_csv(spark.createDataFrame(rows, "sample string, n int"), f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", ["sample"], {"n": "int"}, missing_tokens=())
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_csv_output_is_cut_into_files_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr("cellcohort.sources.csv_files.FILE_ROWS", 10)
    rows = spark.range(35).coalesce(1).select("id", F.lit("two\nlines").alias("text"))
    write_csv(rows, f"{scratch}/csv")
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    assert sorted(read_csv(spark, f"{scratch}/csv/{f}", ["id"]).count() for f in files) == [5, 10, 10, 10]
    assert read_csv(spark, f"{scratch}/csv", ["id"], {"id": "bigint"}).select("id", "text").exceptAll(rows).count() == 0
