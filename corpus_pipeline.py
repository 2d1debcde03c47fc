"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the one before it kept and
decides about all of them; ``run`` stores every step's result on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.llm import mixing, ngram_join, packing, quality, toxicity
from skycurves.llm.jobs import fold, table
from skycurves.sources import workspace


def whole(docs: DataFrame) -> DataFrame:
    """Documents with their whole row in ``row``, so that no column of theirs can clash with an operator's."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored below 0.5 for toxicity, learnt from the labels outside the test fold."""
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels").where(fold(5) != 0))
    return toxicity.score_toxicity(whole(docs), model).where("toxicity.score < 0.5").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored 0.5 or better for quality, learnt from the labels outside the test fold."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels").where(fold(3) != 1))
    return quality.score_quality(whole(docs), model).where("quality.score >= 0.5").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return ngram_join.one_of_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, so that large ones weigh less."""
    return mixing.mix_sources(whole(docs)).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    folder = workspace.new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = workspace.materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
