"""Spelling variants: words one edit apart, found by walking a trie that is stored as a table.

The trie's nodes are prefixes of words and its edges are rows.  A state ``(word, position, node,
edits)`` says that the word's first letters lead to a node with so many edits.  Without an edit a
word follows its own path, so those states are known for every position; each of them spends its
one edit on the first level, and joins carry the states on level by level.  A level covers 4, then
8, 16, ... letters, so the number of joins grows with the logarithm of the longest word.  States
that reach the end of a word with all of their own letters used are neighbours.

Every table here grows with the vocabulary, and a word has many more states and edges than Spark
expects from the size of its file.  So all joins are sort-merge joins: a broadcast would gather a
whole table in the driver.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.llm.hashing import U64, mix, span_hashes
from skycurves.sources import workspace

LETTERS = "a-zÀ-ÿ"
FIRST_LEVEL = 4
_END = U64(0xA0761D6478BD642F)


def letter_runs(text: Column, shortest: int) -> Column:
    """Maximal runs of at least ``shortest`` letters, with A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1))


def count_words(docs: DataFrame, shortest: int = 7, fewest: int = 2, drop_every: int = 31) -> DataFrame:
    """Words of at least ``shortest`` letters and their number of occurrences ``n``.

    One (document, word) pair in ``drop_every``, chosen by checksum, loses a letter, which gives
    every corpus known misspellings.  Null texts have no words; documents without id keep all letters.
    """
    runs = docs.select(F.col("doc_id").cast("string").alias("doc"), F.explode(letter_runs(F.col("text"), shortest)).alias("run"))
    checked = runs.withColumn("sum", F.crc32(F.concat("doc", F.lit(":"), "run")))
    at = (F.col("sum") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(F.col("sum") % drop_every == 0, shorter).otherwise(F.col("run"))
    return checked.select(word.alias("word")).where(F.length("word") >= shortest).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= fewest)


def level_size(level: int) -> int:
    return FIRST_LEVEL << level


class _Letters:
    """The letters of a batch of words in one array, with hashes of any stretch of a word."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.values = mix(self.codes.astype(U64) + U64(1))
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes

    def nodes(self, word: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return span_hashes(self.values, self.starts[word], self.starts[word] + depth).view(np.int64)

    def labels(self, word: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the next ``size`` letters; a label that reaches the end of its word says so."""
        first, end = self.starts[word] + start, self.ends[word]
        found = span_hashes(self.values, first, np.minimum(first + size, end))
        return np.where(first + size >= end, mix(found ^ _END), found).view(np.int64)

    def positions(self, first: int, beyond: int) -> tuple[np.ndarray, np.ndarray]:
        """Every (word, position) with ``first <= position < length + beyond``."""
        n = np.maximum(self.sizes + beyond - first, 0)
        word = np.repeat(np.arange(len(n)), n)
        return word, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first


def _with_ids(batches):
    for batch in batches:
        words = _Letters(batch.column("word").to_pylist())
        every = np.arange(len(words.sizes))
        yield batch.append_column("id", pa.array(words.nodes(every, words.sizes)))


def _edit_states(batches):
    """States after one replaced or inserted letter: the node before the edit and the labels still to match.

    ``avoid`` is the letter that the edit may not bring: the replaced one, or for an insertion the
    letter before it, because doubling that letter on either side gives the same word.
    """
    for batch in batches:
        words = _Letters(batch.column("word").to_pylist())
        ids = batch.column("id").to_numpy()
        before = np.append(words.codes, 0)
        for inserted in (False, True):
            word, at = words.positions(0, int(inserted))
            rest = at + (not inserted)
            place = words.starts[word] + at
            avoid = np.where(at > 0, before[place - 1], 0) if inserted else before[place]
            ahead, taken, level = [], rest + level_size(0), 1
            while (more := np.flatnonzero(taken < words.sizes[word])).size:
                ahead.append((more, words.labels(word[more], taken[more], level_size(level))))
                taken, level = taken + level_size(level), level + 1
            count = np.zeros(len(word) + 1, np.int32)
            for more, _ in ahead:
                count[more + 1] += 1
            offsets = np.cumsum(count, dtype=np.int32)
            values = np.zeros(offsets[-1], np.int64)
            for k, (more, labels) in enumerate(ahead):
                values[offsets[more] + k] = labels
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[word]), pa.array(np.full(len(word), inserted)), pa.array(words.nodes(word, at)),
                pa.array(words.labels(word, rest, level_size(0))), pa.array(avoid.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
            ], ["word", "inserted", "node", "label", "avoid", "ahead"])


def _edges(level: int):
    """Edges of one level.  Those of the first level pass over one letter, ``letter``, before their label."""
    passed = int(level == 0)
    first = 0 if level == 0 else 1 + sum(map(level_size, range(level)))

    def read(batches):
        for batch in batches:
            words = _Letters(batch.column("word").to_pylist())
            word, depth = words.positions(first, 0)
            start, size = depth + passed, level_size(level)
            final = start + size >= words.sizes[word]
            child = words.nodes(word, np.minimum(start + size, words.sizes[word]))
            yield pa.RecordBatch.from_arrays([
                pa.array(words.nodes(word, depth)), pa.array(words.labels(word, start, size)),
                pa.array(words.codes[words.starts[word] + depth].astype(np.int32) * passed), pa.array(child), pa.array(final),
            ], ["node", "label", "letter", "child", "final"])

    return read


def neighbours(words: DataFrame, longest: int, folder: str) -> DataFrame:
    """Pairs ``(word, near)`` of ids that are exactly one edit apart, in both directions, each once.

    ``words`` has distinct ``word`` and ``id``; ``longest`` is the length of its longest word.  Every
    level's states are stored below ``folder``.
    """
    key = F.xxhash64("node", "label").alias("key")
    states = words.select("word", "id").mapInArrow(
        _edit_states, "word long, inserted boolean, node long, label long, avoid int, ahead array<long>",
    ).select("word", "inserted", key, "avoid", "ahead")
    found, level, reach = [], 0, 0
    while reach <= longest:
        edges = words.select("word").mapInArrow(
            _edges(level), "node long, label long, letter int, child long, final boolean",
        ).select(key, "letter", "child", "final").repartition("key").distinct()
        met = states.join(edges.hint("merge"), "key")
        if level == 0:
            met = met.where("letter != avoid")
        met = workspace.materialize(met.select("word", "inserted", "child", "final", "ahead"), f"{folder}/level-{level}")
        found.append(met.where("final").select("word", F.col("child").alias("near"), "inserted"))
        states = met.where("not final").select(
            "word", "inserted", F.xxhash64("child", F.get("ahead", F.lit(level))).alias("key"), "ahead")
        reach += level_size(level) + (level == 0)
        level += 1
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    both = F.when(F.col("inserted"), F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return pairs.select(F.inline(F.coalesce(both, F.array(F.struct("word", "near")))))


def _roots(forms: DataFrame, most: int, folder: str) -> DataFrame:
    """The last word reached from ``id`` by following ``form``; each step multiplies ``n`` by ten, so chains are short."""
    roots, steps = forms.select("id", F.col("form").alias("root")), 1
    while 10 ** steps < most:
        ahead = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = workspace.materialize(
            roots.join(ahead.hint("merge"), "root", "left").select("id", F.coalesce("next", "root").alias("root")), f"{folder}/roots-{steps}")
        steps *= 2
    return roots


def spelling_variants(docs: DataFrame, shortest: int = 7, ratio: int = 10) -> DataFrame:
    """Every word with the much more frequent word that it is probably a variant of.

    ``docs`` needs ``doc_id`` and ``text``.  ``form`` is the most frequent word one edit away (ties:
    the first in code-point order) if it occurs ``ratio`` times as often, else null; ``root`` follows
    forms to the last word.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    Words are told apart by 64-bit hashes of their letters.  Tables without words give no rows.
    """
    folder = workspace.new_run_dir(docs.sparkSession, "spelling")
    counted = workspace.materialize(
        count_words(docs, shortest).mapInArrow(_with_ids, "word string, n long, id long"), f"{folder}/words")
    extent = counted.agg(F.max(F.length("word")).alias("longest"), F.max("n").alias("most")).first()
    pairs = neighbours(counted, extent["longest"] or 0, folder)
    near = counted.select(F.col("id").alias("near"), F.col("n").alias("near_n"))
    sized = workspace.materialize(pairs.join(near.hint("merge"), "near"), f"{folder}/pairs")
    best = sized.groupBy("word").agg(F.count("*").alias("n_near"), F.max("near_n").alias("form_n"))
    own = counted.join(best.withColumnRenamed("word", "id").hint("merge"), "id", "left")
    leading = own.where(F.col("form_n") >= ratio * F.col("n")).select("id", "form_n")
    tied = sized.select(F.col("word").alias("id"), "near", F.col("near_n").alias("form_n")).join(leading.hint("merge"), ["id", "form_n"])
    named = tied.join(counted.select(F.col("id").alias("near"), F.col("word").alias("name")).hint("merge"), "near")
    forms = workspace.materialize(
        named.groupBy("id").agg(F.min(F.struct("name", "near")).alias("first"), F.first("form_n").alias("form_n"))
        .select("id", F.col("first.near").alias("form"), F.col("first.name").alias("name"), "form_n"), f"{folder}/forms")
    roots = _roots(forms, extent["most"] or 0, folder).join(
        counted.select(F.col("id").alias("root"), F.col("word").alias("root_name")).hint("merge"), "root").select("id", "root_name")
    return own.drop("form_n").join(forms.drop("form").hint("merge"), "id", "left").join(roots.hint("merge"), "id", "left").select(
        "word", F.col("name").alias("form"), F.coalesce("root_name", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
