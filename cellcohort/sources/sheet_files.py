"""Parse uploaded CSV sheet files, held as text in a table, into typed sample rows.

Each file is one row, so splitting it into lines, reading its header and
binding columns by header name are per-row expressions: no shuffle, and a
file's lines never leave the task that read it. Commas and line ends count only
outside quoted fields, which start with a double quote; other quotes are text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.schema import SHEET_COLUMNS, SHEET_TYPES
from cellcohort.sources.csv_files import cast_integral

# Field texts that mean a missing value in an uploaded sheet ('none' is a real treatment).
SHEET_MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
)

# Marks of field and line ends: code points that Unicode keeps out of exchanged text.
_FIELD_END, _LINE_END = "\ufdd0", "\ufdd1"


# A field with the comma or line end behind it. A quote opens a quoted field only at its start; without a closing one,
# the field holds the rest of the file. Elsewhere quotes are text.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+(?:"[^,\n]*+[,\n]|\z)|[^,\n]*+[,\n]'
_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?+(.*)$'


def _unquote(field: Column) -> Column:
    """A field without the double quotes around it, doubled quotes inside made single; text behind them stays."""
    inner = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)


def _fields(line: Column) -> Column:
    """The CSV fields of one line as an array of strings, quotes removed."""
    return F.transform(F.split(line, _FIELD_END, -1), _unquote)


def _lines(content: Column) -> Column:
    """Non-blank lines of a file with marked field ends, byte-order mark removed, LF or CRLF line ends."""

    def marked(field: Column) -> Column:
        def but_last(n: int) -> Column:
            return F.substring(field, F.lit(1), F.length(field) - n)

        inside = field.startswith('"') & ~field.rlike(r'(?s)^"[^"]*+(?:""[^"]*+)*+"')  # never closed
        return (
            F.when(inside, but_last(1))
            .when(field.endswith(","), F.concat(but_last(1), F.lit(_FIELD_END)))
            .when(field.endswith("\r\n"), F.concat(but_last(2), F.lit(_LINE_END)))
            .otherwise(F.concat(but_last(1), F.lit(_LINE_END)))
        )

    text = F.concat(F.regexp_replace(content, "^\ufeff", ""), F.lit("\n"))
    fields = F.regexp_extract_all(text, F.lit(_FIELD), F.lit(0))
    return F.filter(F.split(F.array_join(F.transform(fields, marked), ""), _LINE_END, -1), lambda x: x != F.lit(""))


def spread_files(files: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread upload rows over at least ``parallelism`` partitions (default: the session's default
    parallelism) when they arrive in fewer.

    A table of a few hundred large texts is read as one partition, which would parse every file
    in one task; a large table already arrives in many partitions and is left as it is.
    """
    target = parallelism or files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= target:
        return files
    return files.repartition(target, "file_id")


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` as values computed once per row.

    A one-element ``inline`` is a generator, so the optimizer cannot copy the
    expressions into every later reference or into pushed-down filters; a
    file's text is split once, not once per column that reads the split.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_header(files: DataFrame, required: Sequence[str] = SHEET_COLUMNS) -> DataFrame:
    """Add ``_header`` (field names), ``_data`` (data lines) and ``_missing`` (absent required names)."""
    split = _computed_once(files, _all=_lines(F.col("content")))
    lines = F.col("_all")
    header = F.when(F.size(lines) > 0, _fields(F.element_at(lines, 1))).otherwise(F.array().cast("array<string>"))
    data = F.when(F.size(lines) > 1, F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1)))).otherwise(
        F.array().cast("array<string>")
    )
    parts = _computed_once(split, _header=header, _data=data).drop("_all")
    required_names = F.array(*[F.lit(c) for c in required])
    return parts.withColumn("_missing", F.filter(required_names, lambda c: ~F.array_contains(F.col("_header"), c)))


def file_errors(files: DataFrame, required: Sequence[str] = SHEET_COLUMNS) -> DataFrame:
    """Files that give no rows: 'empty' content, or 'missing_columns' with the absent names comma-joined."""
    checked = with_header(files, required)
    empty = F.col("content") == F.lit("")
    error = F.when(empty, F.lit("empty")).when(F.size("_missing") > 0, F.lit("missing_columns"))
    return checked.select(
        "file_id",
        "file_name",
        error.alias("error"),
        F.when(~empty, F.array_join("_missing", ",")).alias("missing"),
    ).where(F.col("error").isNotNull())


def _field_at(fields: Column, index: Column) -> Column:
    """The field at a 1-based header position; NULL when the position is 0 (absent)."""
    return F.when(index > 0, F.try_element_at(fields, index))


def _typed(raw: Column, spark_type: str) -> Column:
    value = F.when(~raw.isin(*SHEET_MISSING_TOKENS), raw)
    if spark_type in ("int", "bigint"):
        return cast_integral(value, spark_type)
    return value


def parse_files(
    files: DataFrame, columns: Sequence[str] = SHEET_COLUMNS, keep: Sequence[str] = (), misread: str | None = None
) -> DataFrame:
    """Typed rows of every readable file: file_id, row_no (data line from 1) and ``columns``.

    Columns bind by header name in any order; extra columns are dropped.
    Files that are empty or lack a column give no rows (see ``file_errors``). ``keep`` names columns of
    ``files`` to repeat on each row; ``misread`` names a flag for rows with text where a whole number belongs.
    """
    checked = with_header(files, columns).where((F.col("content") != "") & (F.size("_missing") == 0))
    positions = {c: F.array_position(F.col("_header"), F.lit(c)) for c in columns}
    exploded = checked.select(
        "file_id",
        *keep,
        *[positions[c].cast("int").alias(f"_i_{c}") for c in columns],
        F.posexplode("_data").alias("_pos", "_line"),
    )
    fields = exploded.select(
        "file_id", *keep, "_pos", *[f"_i_{c}" for c in columns], _fields(F.col("_line")).alias("_f")
    )

    def value(c: str, spark_type: str) -> Column:
        return _typed(_field_at(F.col("_f"), F.col(f"_i_{c}")), spark_type)

    lost = [
        value(c, "string").isNotNull() & value(c, SHEET_TYPES[c]).isNull() for c in columns if SHEET_TYPES[c] != "string"
    ]
    return fields.select(
        "file_id",
        *keep,
        (F.col("_pos") + 1).cast("int").alias("row_no"),
        *[value(c, SHEET_TYPES[c]).alias(c) for c in columns],
        *([reduce(or_, lost, F.lit(False)).alias(misread)] if misread else []),
    )
