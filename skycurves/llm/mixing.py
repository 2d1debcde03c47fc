"""Mixing sources to target weights by temperature, as whole blocks of documents.

A source with token share p gets the weight ``p ** exponent``, normalised: exponent 1 keeps the
shares, 0 makes all sources equal.  The exponent is bisected to the lowest that meets an entropy or
keeps the most repeated source within a limit.  The budget is the smallest that reads every source at
least once, so no document is lost; rarer sources are read again, in a new permutation of their
blocks on each pass, until their token budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skycurves.sources import workspace

BLOCKS = 64


def _source() -> Column:
    """Key of a source; rows without one form a source of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))


def _block() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")


def tokens(text: Column) -> Column:
    """Words of a text, parted by white space; 0 for null and blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def bisect_exponent(shares: DataFrame, entropy: float | None, repetitions: float | None) -> float:
    """Lowest exponent in [0, 1] whose weights meet the target.

    ``shares`` has one row per source with its token share ``p``.  ``entropy`` is the most that the
    weights' entropy may reach (in nats), ``repetitions`` the most often a source may be read.
    Each step tries 16 exponents in one aggregate, so five steps narrow the range a million times.
    """
    low, high = 0.0, 1.0
    for _ in range(5):
        step = (high - low) / 16
        a = F.lit(low) + F.col("k") * step
        tried = (
            shares.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(16)))).withColumn("a", a)
            .groupBy("k", "a").agg(
                F.sum(F.pow("p", F.col("a"))).alias("z"), F.sum(F.pow("p", F.col("a")) * F.log("p")).alias("s"),
                F.max("p").alias("most"), F.min("p").alias("least"))
            .select("k", (F.log("z") - F.col("a") * F.col("s") / F.col("z")).alias("entropy"),
                    F.pow(F.col("most") / F.col("least"), 1 - F.col("a")).alias("repetitions"))
        )
        fits = F.lit(True)
        if entropy is not None:
            fits &= F.col("entropy") <= entropy
        if repetitions is not None:
            fits &= F.col("repetitions") <= repetitions
        k = tried.where(fits).agg(F.min("k")).first()[0]
        if k is None:
            return 1.0
        if k == 0:
            return low
        low, high = low + (k - 1) * step, low + k * step
    return high


def mix_sources(
    docs: DataFrame, entropy: float | None = None, repetitions: float | None = 2.0, seed: int = 0,
) -> DataFrame:
    """Every document once or more, with ``mix_pass`` and its place ``mix_order`` in the mix (0 to 1).

    Reading the rows by ``mix_order`` gives a stream that holds the sources in their target weights
    throughout.  Columns of those two names in ``docs`` are replaced.  Sources meet their budgets to within half a block.  Sources without any token are
    read once; an empty table stays empty.
    """
    run = workspace.new_run_dir(docs.sparkSession, "mixing")
    blocks = workspace.materialize(
        docs.groupBy(_source().alias("mix_source"), _block().alias("mix_block"))
        .agg(F.sum(tokens(F.col("text"))).alias("tokens")), f"{run}/blocks")
    sources = blocks.groupBy("mix_source").agg(F.sum("tokens").alias("source_tokens"))
    total, most = sources.agg(F.sum("source_tokens"), F.max("source_tokens")).first()
    shares = sources.where("source_tokens > 0").select((F.col("source_tokens") / F.lit(total or 1)).alias("p"))
    exponent = bisect_exponent(shares, entropy, repetitions) if total else 1.0

    passes = F.when(F.col("source_tokens") > 0, F.pow(F.lit(most) / F.col("source_tokens"), 1 - exponent)).otherwise(1.0)
    every = blocks.join(sources, "mix_source").withColumn("passes", passes).withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.round("passes", 9)), F.lit(1)).cast("int") - 1)))
    order = Window.partitionBy("mix_source", "mix_pass").orderBy(
        F.xxhash64("mix_source", "mix_block", "mix_pass", F.lit(seed)), "mix_block")
    budget = F.col("passes") * F.col("source_tokens")
    before = F.col("mix_pass") * F.col("source_tokens") + F.sum("tokens").over(order) - F.col("tokens")
    plan = every.withColumn("before", before).where(
        (F.col("mix_pass") == 0) | (F.col("before") + F.col("tokens") / 2 <= budget)
    ).select("mix_source", "mix_block", "mix_pass",
             F.coalesce(F.try_divide("before", budget), F.lit(0.0)).alias("opens"),
             F.coalesce(F.try_divide("tokens", budget), F.lit(1.0)).alias("spans"))
    plan = workspace.materialize(plan, f"{run}/plan")
    place = F.pmod(F.xxhash64("document.doc_id", "mix_pass", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    keyed = docs.select(F.struct("*").alias("document"), _source().alias("mix_source"), _block().alias("mix_block"))
    return keyed.join(plan, ["mix_source", "mix_block"]).select(
        *(F.col("document")[c].alias(c) for c in docs.columns if c not in ("mix_pass", "mix_order")), "mix_pass",
        (F.col("opens") + F.col("spans") * place).alias("mix_order"))
