"""The corpus jobs over a folder of tables: each reads whole tables and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.llm import (
    benchmark_leaks,
    exact_dedup,
    html_text,
    language,
    personal_data,
    quality,
    repeated_text,
    samples,
    sentencepiece_table,
    similar_texts,
    token_alignment,
    token_files,
    toxicity,
)
from cellcohort.session import work_dir
from cellcohort.sources.tables import read_table


def tokenizer_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: number of ids, and digests of ids and decoded text."""
    docs = read_table(spark, tables_dir, "documents")
    return sentencepiece_table.round_trip(docs, tokenizer_file(), keep=["doc_id"]).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.find_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def toxic_documents(spark: SparkSession, tables_dir: str, per_class: int = 3_000) -> DataFrame:
    """Score every document's toxicity; learned from labels outside fold 0 of 5, about ``per_class`` rows a label."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    learned = labels.where(samples.fold("doc_id", 5) != 0)
    model = toxicity.fit(samples.labelled(docs, learned, "toxic", per_class))
    return _judged(toxicity.score(docs, model, keep=["doc_id"]), 5, 0, 0.5)


def document_quality(spark: SparkSession, tables_dir: str, per_class: int = 3_000) -> DataFrame:
    """Score every document's quality; learned from labels outside fold 0 of 5, about ``per_class`` rows a label."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    learned = labels.where(samples.fold("doc_id", 5) != 0)
    model = quality.fit(samples.labelled(docs, learned, "quality", per_class), at_cut=0.3)
    return _judged(quality.score(docs, model, keep=["doc_id"]), 5, 0, 0.3)


def _judged(scored: DataFrame, folds: int, held_out: int, least: float) -> DataFrame:
    return scored.select(
        "doc_id",
        (samples.fold("doc_id", folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def language_model(docs: DataFrame, per_language: int = 500) -> language.LanguageModel:
    """Learn languages from ``documents`` outside fold 1 of 3, about ``per_language`` rows each."""
    return language.fit(samples.labelled(docs, docs.where(samples.fold("doc_id", 3) != 1), "lang", per_language))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from its text."""
    docs = read_table(spark, tables_dir, "documents")
    return language.identify(docs, language_model(docs), keep=["doc_id"]).select(
        "doc_id", (samples.fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"
    )


def benchmark_items_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, each with its items' ids as a comma-separated text."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = benchmark_leaks.find_leaks(docs, benchmark, keep=["doc_id"])
    return found.where(F.size("leaked_items") > 0).select("doc_id", F.array_join("leaked_items", ",").alias("items"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after the removal of all strings of 200 bytes that also start elsewhere."""
    return repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"), 200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of documents that it shares 80 % of its five-word shingles with."""
    return similar_texts.link_similar(read_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    model = personal_data.fit(personal_data.sample_texts(docs))
    found = personal_data.find_personal_data(docs, model, keep=["doc_id"])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(spans: str, kind: str) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    return found.withColumn("spans", F.concat("pattern_spans", "added_spans")).select(
        "doc_id",
        *[F.size(of_kind("pattern_spans", k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(listed("pattern_spans").cast("binary"), 256).alias("base_sha256"),
        listed(F.concat(*[F.array_sort(of_kind("spans", k)) for k in personal_data.KINDS])).alias("spans"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, end_id: int = 2) -> DataFrame:
    """Write every document's token ids to compressed files and read them back: place, number and checksum of the ids."""
    docs = read_table(spark, tables_dir, "documents")
    files = token_files.write_documents(docs, tokenizer_file("byte_bpe_50k.json"), work_dir(spark, "tokens"), end_id)
    return token_files.read_documents(files).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align two tokenizers on every document: tokens, groups, links and how common the links are in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = token_alignment.align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file(), keep=["doc_id"])
    folder = work_dir(spark, "aligned-tokens")
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links", "chunk").write.parquet(folder)
    return token_alignment.rate_links(spark.read.parquet(folder)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
