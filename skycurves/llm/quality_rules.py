"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule bounds one ratio of a text's lengths, symbols, stop words or lines.  All measures and
the verdict are built-in Spark expressions, so the scan stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skycurves.functions.arrays import let

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words per window when looking for repeated passages.
WINDOW = 8
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was with be by this are from or on as "
    "der die das und ist ein eine zu den nicht mit von auf für im dem sich auch "
    "le la les de des un une et est en que qui dans pour pas du il elle "
    "el los las y es por con su para lo del se no al"
).split()


@dataclass(frozen=True)
class Rule:
    """Bounds of ``measure`` for texts of at least ``from_words`` words."""

    name: str
    measure: Callable[[Column], Column]
    low: float | None = None
    high: float | None = None
    from_words: int = 1


def _per(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda m: m[part] / F.greatest(m[whole], F.lit(1))


#: Bounds that ordinary prose keeps with room to spare.
RULES = [
    Rule("word length", _per("word_chars", "n_words"), low=2, high=15),
    Rule("symbols per word", _per("n_symbols", "n_words"), high=0.1),
    Rule("stop words", _per("n_stop_words", "n_words"), low=0.02, from_words=50),
    Rule("repeated lines", _per("n_dup_lines", "n_lines"), high=0.5),
    Rule("words per line", _per("n_words", "n_lines"), low=2),
]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found at two or more places of the text.

    Windows are compared by 64-bit hashes.
    """

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), s - F.get(starts, k - 1)))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeats(found: Column) -> Column:
        twice = F.filter(found, lambda w, k: F.coalesce(w["hash"] == F.get(found, k - 1)["hash"], F.lit(False))
                         | F.coalesce(w["hash"] == F.get(found, k + 1)["hash"], F.lit(False)))
        return let(F.sort_array(F.transform(twice, lambda w: w["start"])), covered)

    def search(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("start")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(placed), repeats))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, search))


def _measures(text: Column) -> Column:
    stop = [form for word in STOP_WORDS for form in (word, word.capitalize())]
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return let(words, lambda w: let(lines, lambda found: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(stop))).cast("long").alias("n_stop_words"),
        F.size(found).cast("long").alias("n_lines"),
    )))


def _broken(rule: Rule, m: Column) -> Column:
    value, broken = rule.measure(m), F.lit(False)
    if rule.low is not None:
        broken = broken | (value < rule.low)
    if rule.high is not None:
        broken = broken | (value > rule.high)
    return F.when((m["n_words"] >= rule.from_words) & broken, F.lit(rule.name))


def judge(text: Column, rules: list[Rule] = RULES) -> Column:
    """Measures and verdict of a whole text, as one struct.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words``, ``n_stop_words``, ``n_lines``,
    ``base_failed`` (under 20 words, or over 30 % of them in repeated passages), ``broken_rules`` and
    ``kept``, true where nothing failed.  A null text counts as empty.
    """

    def verdict(m: Column) -> Column:
        base = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        broken = F.array_compact(F.array(*[_broken(rule, m) for rule in rules]))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines"]
        return F.struct(*[m[n].alias(n) for n in names], base.alias("base_failed"), broken.alias("broken_rules"),
                        (~base & (F.size(broken) == 0)).alias("kept"))

    return let(_measures(F.coalesce(text, F.lit(""))), verdict)
