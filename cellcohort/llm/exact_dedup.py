"""Exact deduplication as a stateful stream, in DataFrame and SQL functions only.

Every document arrives as a small record: the digest of its normalised text, its id and the file that
holds the text. A streaming aggregation keeps one entry per digest, on disk and without expiry: the
largest id, that document's file and the number of arrivals. Digests alone never decide:
where an entry was hit more than once, the full texts are read and compared.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.session import work_dir

#: State on disk, of which an executor holds open only what its running tasks use.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # All stores of an executor share this much memory, however many partitions there are.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
}


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)  # there, lower() touches A-Z alone and is faster
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def sha256(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as 32 bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def update_state(arrivals: DataFrame, folder: str) -> DataFrame:
    """Run the stream ``arrivals`` (digest, id, file) to its end; return the state by digest.

    The state lives in RocksDB with its log in ``folder``; a run with the same folder goes on from there.
    Each micro-batch writes the entries it changed, and the entry with most arrivals is the current one.
    """
    spark = arrivals.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    entries = arrivals.groupBy("digest").agg(
        F.max(F.struct("id", "file")).alias("keeper"), F.count(F.lit(1)).alias("group_size")
    )
    try:
        entries.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/log").trigger(
            availableNow=True
        ).foreachBatch(
            lambda rows, n: rows.write.mode("overwrite").parquet(f"{folder}/changed/batch={n}")
        ).start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    changed = spark.read.schema("digest binary, keeper struct<id: bigint, file: string>, group_size bigint").parquet(
        f"{folder}/changed"
    )
    return changed.groupBy("digest").agg(F.max(F.struct("group_size", "keeper")).alias("last")).select(
        "digest", F.col("last.keeper.id").alias("keep_id"), F.col("last.keeper.file").alias("keep_file"),
        F.col("last.group_size").alias("group_size"),
    )


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """One row per document: its id, digest, keep_id, keep_file, group_size and whether it is kept.

    Of documents with equal normalised texts the one with the largest id is kept. Null and
    empty texts are equal to each other. ``id_col`` must be unique and not null.
    ``digest`` maps a text column to a binary one; a weak digest costs time and never a wrong group.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "exact-dedup")
    texts = docs.select(docs[id_col].cast("long").alias("id"), normalised(docs[text_col]).alias("text"))
    texts.select(digest(F.col("text")).alias("digest"), "id", F.input_file_name().alias("file")).write.parquet(
        f"{folder}/arrivals"
    )
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    update_state(spark.readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals"), f"{folder}/state").write.parquet(
        f"{folder}/entries"
    )
    entries = spark.read.parquet(f"{folder}/entries")
    grouped = arrivals.join(entries, "digest")

    # Compare the texts behind every repeated digest; one text per digest and task is shuffled.
    hits = grouped.where("group_size > 1").select("id", "digest")
    unequal = (
        texts.join(hits, "id").groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
        .where("low != high").select("digest")
    )
    unequal.write.parquet(f"{folder}/unequal")
    unequal = spark.read.parquet(f"{folder}/unequal")
    if not unequal.isEmpty():
        apart = texts.join(hits.join(unequal, "digest"), "id")
        by_text = apart.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        split = apart.join(by_text, ["digest", "text"]).join(
            arrivals.select(F.col("id").alias("keep_id"), F.col("file").alias("keep_file")), "keep_id"
        )
        columns = ["digest", "id", "keep_id", "keep_file", "group_size"]
        grouped = grouped.join(unequal, "digest", "left_anti").select(columns).unionByName(split.select(columns))
    return grouped.select(
        F.col("id").alias(id_col), "digest", "keep_id", "keep_file", "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
    )
