"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a document, from its id alone."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """About ``per_class`` documents of each value of ``label``, or all if there are fewer: columns ``label`` and ``text``.

    The ids are drawn by hash from ``labels`` first, so texts are read for the sample only. Each label's share
    follows from its count, so no label's rows meet in one task. Null labels and texts are left out. Texts
    are whole and of any length, so read them in tasks and not on the driver.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label].alias("label")).dropna()
    shares = known.groupBy("label").agg((per_class / F.count("id")).alias("share"))  # one row a label
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    ids = known.join(F.broadcast(shares), "label").where(draw < F.col("share")).select("id", "label")
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return texts.dropna().join(F.broadcast(ids), "id").select("label", "text")
