"""Toxic passages as maximum-scoring segments of token log-odds.

A token's score is its log-odds between toxic and clean documents under a Dirichlet
prior (Monroe et al. 2008).  Rare and unseen words fall back to the score of their
leading letters, so inflected forms of a known word count too.  Words of clean documents
cost their own log-odds, all other words a fixed penalty.  One linear scan
(Ruzzo and Tompa 1999) finds every maximal segment of a text whose scores sum high;
extreme-value statistics (Karlin and Altschul 1990) turn a segment's sum into the number
of such segments expected by chance in a clean text of that length, and a document is scored
by the evidence of all its significant segments together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycurves.llm.samples import labelled_sample

TOKEN = re.compile(r"\w+")
STEMS = (6, 5, 4)
HEAD = min(STEMS)
SAMPLE_ROWS = 30_000
#: A segment counts when a clean text of the same length would hold fewer than this many by chance.
SIGNIFICANT = 0.05

SEGMENT = T.StructType([
    T.StructField("first_token", T.IntegerType()),
    T.StructField("last_token", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("expected", T.DoubleType()),
])
VERDICT = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("segments", T.ArrayType(SEGMENT)),
])


def token_keys(token: str) -> Iterator[str]:
    """The word itself, then its leading letters from long to short."""
    yield token
    for n in STEMS:
        if len(token) > n:
            yield token[:n] + "*"


def maximal_segments(values: list[tuple[int, float]], penalty: float) -> list[tuple[int, int, float]]:
    """Every maximal scoring segment of a text, as (first, last, sum).

    ``values`` lists the tokens with a known score by position; every other token costs
    ``penalty``.  Segments begin and end at positive scores.  Linear in the number of listed tokens.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before and after, last one that starts lower
    total, previous = 0.0, -1
    for position, value in values:
        total -= penalty * (position - previous - 1)
        previous = position
        if value <= 0:
            total += value
            continue
        first, before = position, total
        total += value
        after = total
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                found.append((first, position, before, after, k))
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Token scores, the clean texts' segment statistics and the final calibration."""

    scores: dict[str, float]
    penalty: float = 0.5
    decay: float = 1.0
    density: float = 1e-4
    slope: float = 1.0
    offset: float = -3.0

    def __post_init__(self):
        self.heads = {k.rstrip("*")[:HEAD] for k, score in self.scores.items() if score > 0}

    def token_score(self, token: str) -> float:
        """Score of the most specific known key of a token; 0 when none is known."""
        return next((self.scores[k] for k in token_keys(token) if k in self.scores), 0.0)

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of tokens and the maximal segments of the whole text."""
        tokens = TOKEN.findall(text.lower()) if isinstance(text, str) else []
        heads, scores = self.heads, self.scores
        values = {i: self.token_score(w) for i, w in enumerate(tokens) if w[:HEAD] in heads}
        if not any(v > 0 for v in values.values()):
            return len(tokens), []
        known = ((i, values[i] if i in values else scores.get(w, 0.0)) for i, w in enumerate(tokens))
        return len(tokens), maximal_segments([v for v in known if v[1]], self.penalty)

    def expected(self, n_tokens: int, segment_sum: float) -> float:
        """Segments this high expected by chance in a clean text of ``n_tokens``."""
        return self.density * max(n_tokens, 1) * math.exp(-self.decay * segment_sum)

    def evidence(self, n_tokens: int, segments: list[tuple[int, int, float]]) -> float:
        """Log-scale evidence of all segments that chance does not explain."""
        surprise = (-math.log(max(self.expected(n_tokens, s), 1e-12)) for _, _, s in segments)
        return math.log1p(sum(x for x in surprise if x > -math.log(SIGNIFICANT)))

    def probability(self, evidence: float) -> float:
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.offset))))


def _token_counts(sample: DataFrame) -> DataFrame:
    """Documents of each class that hold a key, combined per batch before the shuffle."""

    def count(batches):
        for batch in batches:
            by_label = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"]):
                by_label[label].update({k for w in set(TOKEN.findall(text.lower())) for k in token_keys(w)})
            clean, toxic = by_label
            if toxic:
                yield pd.DataFrame([(k, n, clean[k]) for k, n in toxic.items()], columns=["key", "toxic", "clean"])
            only = [(k, 0, n) for k, n in clean.items() if k not in toxic]
            if only:
                yield pd.DataFrame(only, columns=["key", "toxic", "clean"])

    counts = sample.mapInPandas(count, "key string, toxic long, clean long")
    return counts.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _calibrate(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic curve from evidence to probability, by Newton steps with a weak prior."""
    x = np.column_stack((evidence, np.ones(len(evidence))))
    w = np.array([1.0, -3.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - label) + 0.01 * w
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(w[0], 1e-3)), float(w[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS,
    prior_documents: float = 0.5, min_z: float = 3.2, margin: float = 3.0,
) -> ToxicityModel:
    """Learn token scores and calibration from at most ``sample_rows`` labelled documents.

    A key's score is its log-odds less ``margin``, so that words that are merely somewhat
    commoner in toxic documents count for nothing.  It must lie ``min_z`` standard errors
    above zero; the prior adds ``prior_documents`` documents of each class to every key.  Whole words that lie as far
    below zero keep their negative log-odds, at least the fixed penalty.  Without labelled documents of both classes
    the model knows no tokens and scores every text alike, below 0.5.
    """
    sample = labelled_sample(docs, labels, label, sample_rows)
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({})
    a, b = F.col("toxic") + prior_documents, F.col("clean") + prior_documents
    odds = F.log(a / (toxic + 2 * prior_documents - F.col("toxic") + 1)) - F.log(
        b / (clean + 2 * prior_documents - F.col("clean") + 1))
    z = F.col("odds") / F.sqrt(1 / a + 1 / b)
    bad = (F.col("toxic") >= 2) & (F.col("odds") > margin) & (z >= min_z)
    good = (F.col("odds") < -ToxicityModel.penalty) & (z <= -min_z) & ~F.col("key").endswith("*")
    scored = _token_counts(sample).withColumn("odds", odds).where(bad | good)
    model = ToxicityModel({r["key"]: r["odds"] - margin if r["odds"] > 0 else r["odds"]
                           for r in scored.select("key", "odds").collect()})

    def scan(batches):
        for batch in batches:
            rows = [(label, *model.scan(text)) for text, label in zip(batch["text"], batch["label"])]
            yield pd.DataFrame({
                "label": [r[0] for r in rows], "tokens": [r[1] for r in rows],
                "sums": [[float(s[2]) for s in r[2]] for r in rows],
            })

    scans = sample.mapInPandas(scan, "label int, tokens long, sums array<double>").collect()
    chance = [s for r in scans if r["label"] == 0 for s in r["sums"]]
    tokens = sum(r["tokens"] for r in scans if r["label"] == 0)
    floor = min(chance, default=0.0)
    model.decay = (len(chance) + 1) / (sum(s - floor for s in chance) + 1)
    model.density = (len(chance) + 1) / (tokens + 1) * math.exp(model.decay * floor)
    evidence = np.array([model.evidence(r["tokens"], [(0, 0, s) for s in r["sums"]]) for r in scans])
    model.slope, model.offset = _calibrate(evidence, np.array([r["label"] for r in scans], float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add a struct ``column``: ``score`` (0 to 1) and the significant ``segments`` of each text.

    Segments give token positions (words of letters, digits and underscores), the summed
    log-odds and the number of such segments expected by chance.  Null and empty texts have
    no segments and the score of a text without any toxic evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(VERDICT)
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in batches:
            scores, spans = [], []
            for text in batch:
                n, segments = m.scan(text)
                scores.append(m.probability(m.evidence(n, segments)))
                expected = ((a, b, s, m.expected(n, s)) for a, b, s in segments)
                spans.append([dict(zip(SEGMENT.names, x)) for x in expected if x[3] < SIGNIFICANT])
            yield pd.DataFrame({"score": scores, "segments": spans})

    return docs.withColumn(column, verdict("text"))
