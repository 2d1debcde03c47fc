"""Document quality by attention over passages.

Every passage of a text is encoded; a gated attention network (Ilse et al. 2018) learns
from document labels alone which passages matter, and the document's score is read from
the attention-weighted mean of its passage vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.llm.hashing import U64, Words, chunks, mix
from skycurves.llm.samples import labelled_sample

PASSAGE_WORDS = 48
PASSAGES = 48
SAMPLE_ROWS = 8_000

#: Groups of bytes whose neighbourhoods describe the writing: other, lower case, upper case, digit,
#: space, line break, full stop, comma, sentence marks, symbols, brackets and quotes, beyond ASCII.
_GROUPS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".", ",",
           "!?:;", "#$%&*+/<=>@\\^_`|~", "()[]{}'\"-"]
_GROUP_OF = np.zeros(256, np.int64)
for _i, _letters in enumerate(_GROUPS):
    _GROUP_OF[[ord(c) for c in _letters]] = _i
_GROUP_OF[128:] = len(_GROUPS)
N_GROUPS = len(_GROUPS) + 1
#: Hash buckets of words and word pairs; the encoder learns one vector for each.
WORD_BUCKETS = 256
N_FEATURES = N_GROUPS * N_GROUPS + 6 + WORD_BUCKETS


def encode_passages(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a run of texts, and each text's number of passages.

    A passage is ``PASSAGE_WORDS`` words; texts of more than ``PASSAGES`` passages get
    longer ones, so a text of any length is covered whole by a bounded number.  Features
    are shares of neighbouring character groups, word length, how often words repeat
    at once, within the passage and as pairs within the text, and shares of hashed words and
    word pairs.  A text without words is one passage of zeros.
    """
    words = Words(run)
    length = np.maximum(PASSAGE_WORDS, -(-words.counts // PASSAGES))
    bags = np.maximum(1, -(-words.counts // length))
    first = np.cumsum(bags) - bags
    out = np.zeros((int(bags.sum()), N_FEATURES), np.float32)
    if not len(words.starts):
        return out, bags
    position = np.arange(len(words.starts)) - words.firsts[words.text]
    passage = first[words.text] + position // length[words.text]
    n_words = np.bincount(passage, minlength=len(out)).astype(float)
    seen = np.maximum(n_words, 1)

    spread = np.zeros(len(words.buffer), np.int64)
    opens = np.flatnonzero(np.diff(passage, prepend=-1))
    spread[words.starts[opens[1:]]] = np.diff(passage[opens])
    of_byte = np.cumsum(spread) + passage[0]
    group = _GROUP_OF[words.buffer]
    pairs = (of_byte[:-1] * N_GROUPS + group[:-1]) * N_GROUPS + group[1:]
    shares = np.bincount(pairs, minlength=len(out) * N_GROUPS**2).reshape(len(out), -1)
    out[:, :N_GROUPS**2] = np.sqrt(shares / np.maximum(shares.sum(1, keepdims=True), 1))

    def repeated(key: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
        """Share of an owner's keys that are repeats (40 hash bits tell keys of one owner apart)."""
        keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (key >> np.uint64(24)))
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        total = np.bincount(owner, minlength=owners)
        distinct = np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=owners)
        return (total - distinct) / np.maximum(total, 1)

    h, owner = words.hashes, np.repeat(np.arange(len(run)), bags)
    before = np.concatenate((h[:1] + np.uint64(1), h[:-1]))
    pair = mix(before * np.uint64(3) + h)
    stats = out[:, N_GROUPS**2:]
    stats[:, 0] = np.bincount(passage, weights=words.ends - words.starts, minlength=len(out)) / seen / 10
    stats[:, 1] = np.bincount(passage[(h == before) & (position > 0)], minlength=len(out)) / seen
    stats[:, 2] = repeated(h, passage, len(out))
    stats[:, 3] = repeated(pair, words.text, len(run))[owner]
    stats[:, 4] = np.log1p(n_words) / 5
    stats[:, 5] = np.log1p(words.counts)[owner] / 10
    inner = np.flatnonzero(np.diff(passage, prepend=-1) == 0)
    at = np.concatenate((passage * WORD_BUCKETS + (h >> U64(40)).astype(np.int64) % WORD_BUCKETS,
                         passage[inner] * WORD_BUCKETS + (pair[inner] >> U64(40)).astype(np.int64) % WORD_BUCKETS))
    bags_of_words = np.bincount(at, minlength=len(out) * WORD_BUCKETS).reshape(len(out), -1)
    out[:, -WORD_BUCKETS:] = np.sqrt(bags_of_words / np.maximum(bags_of_words.sum(1, keepdims=True), 1))
    return out, bags


@dataclass
class QualityModel:
    """Weights of the passage encoder, the attention gates and the document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(mean: np.ndarray, scale: np.ndarray, hidden: int = 24, gate: int = 12, seed: int = 7) -> QualityModel:
        rng = np.random.default_rng(seed)
        d = len(mean)
        shapes = {"encode": (d, hidden), "encode_0": (hidden,), "tanh": (hidden, gate), "sigmoid": (hidden, gate),
                  "attend": (gate,), "score": (hidden,), "score_0": (1,)}
        return QualityModel(mean, scale, {
            k: rng.normal(0, 1 / np.sqrt(s[0]), s) if not k.endswith("_0") else np.zeros(s) for k, s in shapes.items()})

    def forward(self, features: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        """Document logits and everything the gradient needs."""
        w = self.weights
        first = np.cumsum(bags) - bags
        owner = np.repeat(np.arange(len(bags)), bags)
        x = np.clip((features.astype(np.float32) - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        t = np.tanh(h @ w["tanh"])
        s = 1 / (1 + np.exp(-np.clip(h @ w["sigmoid"], -30, 30)))
        e = (t * s) @ w["attend"]
        e = np.exp(e - np.maximum.reduceat(e, first)[owner])
        a = e / np.add.reduceat(e, first)[owner]
        z = np.add.reduceat(h * a[:, None], first)
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "owner": owner, "first": first,
                "logit": z @ w["score"] + w["score_0"][0]}

    def gradient(self, f: dict[str, np.ndarray], error: np.ndarray, decay: float) -> dict[str, np.ndarray]:
        """Gradient of the mean loss; ``error`` is its derivative by each document's logit."""
        w, owner = self.weights, f["owner"]
        dz = error[:, None] * w["score"]
        da = (f["h"] * dz[owner]).sum(1)
        de = f["a"] * (da - np.add.reduceat(f["a"] * da, f["first"])[owner])
        dts = de[:, None] * w["attend"]
        dt = dts * f["s"] * (1 - f["t"] ** 2)
        ds = dts * f["t"] * f["s"] * (1 - f["s"])
        dh = f["a"][:, None] * dz[owner] + dt @ w["tanh"].T + ds @ w["sigmoid"].T
        dx = dh * (1 - f["h"] ** 2)
        out = {"encode": f["x"].T @ dx, "encode_0": dx.sum(0), "tanh": f["h"].T @ dt, "sigmoid": f["h"].T @ ds,
               "attend": (f["t"] * f["s"]).T @ de, "score": f["z"].T @ error, "score_0": error.sum(keepdims=True)}
        return {k: g + decay * w[k] for k, g in out.items()}

    def predict(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Score of every text and the position of its most attended passage."""
        scores, top = [np.zeros(0)], [np.zeros(0, int)]
        for _, run in chunks(texts):
            f = self.forward(*encode_passages(run))
            scores.append(1 / (1 + np.exp(-np.clip(f["logit"], -30, 30))))
            peak = np.lexsort((-f["a"], f["owner"]))[f["first"]]
            top.append(peak - f["first"])
        return np.concatenate(scores), np.concatenate(top)


def _train(features: np.ndarray, bags: np.ndarray, label: np.ndarray, epochs: int, rate: float, decay: float,
           seed: int = 11) -> QualityModel:
    """Adam over shuffled batches of documents."""
    model = QualityModel.fresh(features.mean(0, dtype=np.float32), features.std(0, dtype=np.float32) + 0.02)
    first = np.cumsum(bags) - bags
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 128)):
            step += 1
            rows = np.concatenate([np.arange(first[i], first[i] + bags[i]) for i in batch])
            f = model.forward(features[rows], bags[batch])
            error = (1 / (1 + np.exp(-np.clip(f["logit"], -30, 30))) - label[batch]) / len(batch)
            pace = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
            for k, g in model.gradient(f, error, decay).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                model.weights[k] -= pace * (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS,
    epochs: int = 12, rate: float = 0.01, decay: float = 1e-4,
) -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents.

    Tasks encode the passages; the driver receives at most ``PASSAGES`` vectors of
    ``N_FEATURES`` numbers for each sampled document.  Without labelled documents the
    model scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, label, sample_rows)

    def encode(batches):
        for batch in batches:
            for first, run in chunks(batch["text"]):
                features, bags = encode_passages(run)
                ends = np.cumsum(bags)
                yield pd.DataFrame({
                    "label": batch["label"].to_numpy()[first:first + len(run)],
                    "features": [features[e - n:e].astype(np.float16).tobytes() for e, n in zip(ends, bags)],
                })

    rows = sample.mapInPandas(encode, "label int, features binary").toArrow().to_pandas()
    if rows.empty:
        model = QualityModel.fresh(np.zeros(N_FEATURES), np.ones(N_FEATURES))
        model.weights["score"][:] = 0
        return model
    rows = rows.sort_values(["label", "features"])
    bags = (rows["features"].str.len() // (2 * N_FEATURES)).to_numpy()
    features = np.frombuffer(b"".join(rows["features"]), np.float16).reshape(-1, N_FEATURES)
    return _train(features, bags, rows["label"].to_numpy(float), epochs, rate, decay)


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality") -> DataFrame:
    """Add a struct ``column``: ``score`` (0 to 1) and ``passage``, the most attended one (from 0).

    Null and empty texts are scored as one passage without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passage int")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, top = shared.value.predict(batch)
            yield pd.DataFrame({"score": scores, "passage": top})

    return docs.withColumn(column, score("text"))
