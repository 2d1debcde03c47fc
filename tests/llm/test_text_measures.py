"""Quality rules, token alignment and spelling variants against plain versions, over rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skycurves.llm import quality_rules, spelling, token_alignment

DOCS = "doc_id long, text string, run long, word string"
ODD = [None, "", " \n ", "x", "é" * 30, "a b  c", "the " * 40, "a\r\nb\r\na\r\nb", "one two three four five six seven eight",
       "<s> ▁ <|endoftext|> <0x41>", "\x00 nul ́ \U0001f600", "line one here\n\nline one here\nline one here \n"]


def texts(n: int, seed: int = 0) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "wonderful", "wonderfull", "straße", "naïveté", "#$%", "measure", "measures"]
    made = []
    for _ in range(n):
        run = rng.choices(vocabulary, k=rng.randrange(1, 90))
        made.append("".join(w + rng.choice([" ", " ", "  ", "\n", "\t"]) for w in run + run[:rng.randrange(20)]))
    return ODD + made


def rows(spark, made: list):
    """Documents with columns named as the operators name their own."""
    return spark.createDataFrame([(i, t, 1, "own") for i, t in enumerate(made)], DOCS)


def plain_measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_rule_measures_match_plain_counts(spark):
    made = texts(60)
    got = rows(spark, made).select("doc_id", quality_rules.judge(F.col("text")).alias("m")).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r.doc_id: tuple(r.m[n] for n in names) for r in got} == {i: plain_measures(t) for i, t in enumerate(made)}
    assert all(not r.m.kept for r in got if r.m.base_failed or r.m.broken_rules)


def test_rules_keep_prose_and_name_what_failed(spark):
    rng = random.Random(1)
    prose = [" ".join(rng.choices("the of and a garden river stone window light under".split(), k=12)) + "." for _ in range(12)]
    table = ["\n".join(prose), " ".join(w + "###" for w in " ".join(prose).split()), "\n".join(" ".join(prose).split())]
    got = rows(spark, table).select(quality_rules.judge(F.col("text")).alias("m")).collect()
    assert [r.m.kept for r in got] == [True, False, False]
    assert "symbols per word" in got[1].m.broken_rules and "words per line" in got[2].m.broken_rules


def plain_alignment(made: list) -> dict:
    """Group and link tokens of one text at a time, with the encoders' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {c: b for b, c in byte_letters().items()}
    documents, held = {}, Counter()
    for i, text in enumerate(made):
        a, b = (left.encode(f" {text}", add_special_tokens=False).ids, right.encode(text)) if text else ([], [])
        sides = [[(x, bytes(letters[c] for c in left.id_to_token(x))) for x in a],
                 [(x, bytes([int(right.id_to_piece(x)[3:5], 16)]) if right.is_byte(x)
                   else right.id_to_piece(x).replace("▁", " ").encode()) for x in b]]
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            sides = [[], []]
        spans = []
        for side in sides:
            end, out = 0, []
            for x, token in side:
                out.append((end, end + len(token), x))
                end += len(token)
            spans.append(out)
        joint = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [[[str(x) for s, e, x in side if lo <= s and e <= hi] for side in spans] for lo, hi in zip([0, *joint], joint)]
        links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
        held.update(set(links))
        written = ";".join("|".join(map(",".join, g)) for g in groups)
        documents[i] = (len(spans[0]), len(spans[1]), len(joint), links, hashlib.sha256(written.encode()).hexdigest() if written else "")
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return {i: (a, b, g, len(links), sum(held[k] == best[k[0]] for k in links), sum(held[k] for k in links), digest)
            for i, (a, b, g, links, digest) in documents.items()}


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


@pytest.mark.parametrize("fan_in,run_bytes", [(256, 1 << 21), (2, 200)])
def test_alignment_matches_plain_links(spark, monkeypatch, fan_in, run_bytes):
    monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
    monkeypatch.setattr(token_alignment, "RUN_BYTES", run_bytes)
    made = texts(25, seed=3)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(rows(spark, made)).collect()}
    assert got == plain_alignment(made)


def plain_variants(made: list) -> dict:
    n = Counter()
    for i, text in enumerate(made):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            n[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    found = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in found.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(found[w]), n.get(form.get(w))) for w in n}


def test_variants_match_all_pairs(spark):
    rng = random.Random(5)
    bases = ["aaaaaaa", "wonderful", "ÀÉÎÖéèüß", "abcabcabcabcabcabcabcabcabc", "z" * 40, "Measuring"]
    made: list = [None, "", "short", "y" * 3000 + " " + "y" * 2999] * 2
    for _ in range(500):
        word = rng.choices(bases, weights=[60, 30, 10, 8, 5, 40])[0]
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", "a", "e", word[k] * 2]) + word[k + 1:]
        made.append(f"{word}, {word} {rng.choice(bases)}!")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows(spark, made)).collect()}
    assert got == plain_variants(made)


def test_spelling_variants_gather_no_vocabulary_in_the_driver(spark, monkeypatch):
    plans, store = [], spelling.workspace.materialize

    def stored(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, path)

    monkeypatch.setattr(spelling.workspace, "materialize", stored)
    found = spelling.spelling_variants(rows(spark, texts(50)))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) > 3 and not any("Broadcast" in p for p in plans)


def test_empty_tables_give_empty_results(spark):
    empty = rows(spark, []).limit(0)
    assert empty.select(quality_rules.judge(empty.text)).count() == 0
    assert token_alignment.align_tokens(empty).count() == 0
    assert spelling.spelling_variants(empty).count() == 0
