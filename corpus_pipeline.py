"""From raw documents to token ids: filter by language, deduplicate, decontaminate, encode.

Every stage works on all that the one before it kept, and is written before the next one starts, so a lost
executor costs one stage at most. Each takes (spark, docs, tables_dir); all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.llm import benchmark_leaks, exact_dedup, language, sentencepiece_table, similar_texts
from cellcohort.llm.queries import language_model, tokenizer_file
from cellcohort.session import work_dir
from cellcohort.sources.tables import read_table


def _kept(docs: DataFrame, step: Callable[[DataFrame], DataFrame], added: tuple[str, ...], condition: Column) -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds on what ``step`` has ``added``; own columns of these names stay."""
    own = {c: f"__own_{n}" for n, c in enumerate(docs.columns) if c.lower() in added}
    found = step(docs.withColumnsRenamed(own)).where(condition)
    return found.select([F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, tables_dir: str, wanted: Collection[str] | None = None
) -> DataFrame:
    """Drop documents whose predicted language is unknown or, if ``wanted`` is given, not one of these.

    Null texts and texts without a letter have no language. A corpus without labels in ``lang`` teaches none, so there only
    those texts are dropped.
    """
    model = language_model(docs)
    if not model.families.classes:
        return docs.where(language.has_letter())
    found = F.col("lang_pred")
    return _kept(
        docs, lambda d: language.identify(d, model), ("lang_pred", "score"),
        found != language.UNKNOWN if wanted is None else found.isin(*wanted),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return docs.join(exact_dedup.find_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most five-word shingles."""
    groups = similar_texts.link_similar(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return _kept(docs, lambda d: benchmark_leaks.find_leaks(d, benchmark), ("leaked_items",), F.size("leaked_items") == 0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``ids``, the pieces of each text, ``n_tokens`` and ``round_trip``, whether they decode to the same text.

    Null texts count as empty. A name that ``docs`` has already gets an underscore in the new column.
    """
    taken = {c.lower() for c in docs.columns}

    def free(name: str) -> str:
        while name in taken:
            name += "_"
        return name

    ids, decoded = free("ids"), free("decoded")
    back = sentencepiece_table.round_trip(docs, tokenizer_file(), ids_col=ids, decoded_col=decoded)
    same = F.col(decoded) == F.coalesce("text", F.lit(""))
    return back.withColumns({free("n_tokens"): F.size(ids).cast("long"), free("round_trip"): same}).drop(decoded)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("similar texts", drop_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written to the shared folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
