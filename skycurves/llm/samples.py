"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents as ``(text, label)``, the same ones on every run.

    Rows are taken in the order of a hash of their id.  Rows without id, text or label are
    left out; repeated texts count once, so that a group of copies weighs as one document.
    Only the chosen ids (8 bytes each, ``rows`` at most) are sent to the tasks that read texts.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label").dropDuplicates(["text"])
