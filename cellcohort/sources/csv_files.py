"""Headed CSV files: read by header name with checks, write replacing earlier output.

Spark's CSV reader fails quietly on bad input: given a schema it binds by
position, an empty file gives zero rows, and a file with another delimiter
gives one wide string column. So the reader here takes the header without a
schema, checks that the required names are present, and only then casts the
columns it knows by name. A leading byte-order mark is stripped by the reader.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field texts read as missing values, as the common data-frame libraries do.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


# A file whose fields may hold line breaks is read by one task, so files end after this many rows.
FILE_ROWS = 500_000


class EmptyInputError(ValueError):
    """The input file holds no header line."""


class MissingColumnsError(KeyError):
    """The header lacks columns the caller requires."""


def missing_to_null(c: str, tokens: Sequence[str] = MISSING_TOKENS):
    """The column with missing-value tokens turned into NULL; other text kept as written."""
    if not tokens:
        return F.col(c)
    return F.when(~F.col(c).isin(*tokens), F.col(c))


def cast_integral(c, spark_type: str):
    """Cast text such as ``7`` or ``7.0`` to an integer type; real fractions and values out of range give NULL."""
    dec = F.col(c).try_cast("decimal(38,6)") if isinstance(c, str) else c.try_cast("decimal(38,6)")
    whole = dec == F.floor(dec)
    return F.when(whole, dec.try_cast(spark_type))


def read_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    types: Mapping[str, str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read headed CSV at ``path``, binding columns by header name.

    Raises ``EmptyInputError`` when there is no header and
    ``MissingColumnsError`` when a required column is absent. Known columns
    (``types``) are cast by name; integral types accept ``7.0``. Other columns
    pass through as text. Fields equal to one of ``missing_tokens`` read as
    NULL; pass an empty sequence to keep every text as written.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    columns = raw.columns
    if not columns:
        raise EmptyInputError(f"no header in {path}")
    missing = [c for c in required if c not in columns]
    if missing:
        raise MissingColumnsError(f"{path} lacks columns {missing}")
    types = dict(types or {})
    out = []
    for c in columns:
        value = missing_to_null(c, missing_tokens)
        t = types.get(c)
        if t in ("int", "bigint", "smallint", "tinyint"):
            value = cast_integral(value, t)
        elif t and t != "string":
            value = value.try_cast(t)
        out.append(value.alias(c))
    return raw.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed, comma-delimited CSV at ``path``, replacing earlier output.

    NULL is written as an empty field and an empty string as ``""``, so the
    two read back apart. Doubles are written in their shortest exact form.
    """
    out = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "double":
            out.append(F.col(field.name).cast("string").alias(field.name))
        else:
            out.append(F.col(field.name))
    (
        df.select(*out)
        .write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", FILE_ROWS)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
