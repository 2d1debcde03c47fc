"""Operators for training text, against plain versions over small rows made up for the tests."""

from __future__ import annotations

import codecs
import hashlib
import os
import random
import re
import textwrap
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from skycurves.llm import (html_text, licenses, lz_fingerprint, mixing, ngram_join, packing, quality, toxicity,
                           vector_dedup, warc)

WORDS = [f"{a}{b}" for a in "ka lo mi ne ru ta vo su".split() for b in "ba de fi go lu ma no pi".split()]
DOCS = "doc_id long, text string, source string, _verdict string"


def words(n: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def near_copies() -> list[tuple]:
    rows = []
    for group in range(6):
        base = words(90 + 40 * group, group)
        for copy in range(1 + 7 * (group % 3)):
            text, rng = list(base), random.Random(copy)
            for _ in range(copy % 5):
                text[rng.randrange(len(text))] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(text), "s", None))
    odd = [None, "", "  \n", "One two", "one  TWO", "É é", "x" * 50_000, "a\x0bb\x85c", "same " * 300]
    return rows + [(100 + i, t, None, "kept") for i, t in enumerate(odd)] + [(None, "no id", "s", None)]


def test_ngram_components_match_all_pairs(spark):
    rows = near_copies()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           ngram_join.ngram_components(spark.createDataFrame(rows, DOCS)).collect()}
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if 100 * len(x & y) >= 75 * len(x | y) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    assert got.pop(None)[1] is None
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_repeated_and_missing_ids_are_judged_by_their_own_text(spark):
    a, b, c, d = (words(80, seed) for seed in (50, 51, 52, 53))
    near = [" ".join(x[:-1] + ["other"]) for x in (a, b, c, d)]
    a, b, c, d = map(" ".join, (a, b, c, d))
    rows = [(1, a), (7, near[0]), (7, b), (None, near[2]), (None, c), (4, d), (4, d), (None, near[3]), (None, "alone"),
            (9, "twice the same"), (9, "twice the same"), (5, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in ngram_join.ngram_components(docs).collect())
    assert found == sorted([(1, 1), (7, 1), (7, 7), (0, 0), (0, 0), (4, 4), (4, 4), (0, 4), (0, 0), (9, 9), (9, 9), (5, 5), (0, 0)])
    kept = [tuple(r) for r in ngram_join.one_of_similar(docs).collect()]
    assert sum(r in kept for r in ((None, c), (None, near[2]))) == 1
    assert sorted((r for r in kept if r[1] not in (c, near[2])), key=str) == sorted(
        [(1, a), (7, b), (4, d), (None, "alone"), (9, "twice the same"), (5, None), (None, None)], key=str)


def test_similar_sets_reuses_counts_of_the_set_before():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 5000, 400)).astype(np.uint64)
    sets = sorted((np.sort(rng.choice(base, n, replace=False)) for n in rng.integers(200, len(base), 60)), key=len)
    got = {(i, int(j)) for i, found in ngram_join.similar_sets(sets, sets, 75) for j in found}
    want = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
            if 100 * len(set(a) & set(b)) >= 75 * len(set(a) | set(b))}
    assert got == want


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = near_copies() + [(200, " ".join(words(9000, 3)), "s", None), (200, "again\n\n  spaced\t", "s", None)]
    rows += [(201, "a <|endoftext|> b", "s", None), (202, "<|endoftext|><|endoftext|>  x <|endoftext|", "s", None)]
    pieces = packing.pack(spark.createDataFrame(rows, DOCS)).toPandas()
    texts = {r[0]: r[1] or "" for r in rows if r[0] not in (None, 200)}
    for doc, group in pieces[pieces.doc_id.isin(list(texts))].groupby("doc_id"):
        ids = np.array(whole.encode(texts[doc], add_special_tokens=False).ids + [1], "<u4")
        assert group.length.sum() == len(ids) == group.doc_tokens.iloc[0]
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in group.itertuples())
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert (group.offset == group.length.cumsum() - group.length).all() and group.length.sum() <= packing.CAPACITY


def test_packing_pads_little():
    lengths = np.array([n for i in range(3000) for n in packing.cut(random.Random(i).randrange(1, 5000))])
    sequence, offset = packing.fill(lengths)
    assert lengths.sum() / ((sequence.max() + 1) * packing.CAPACITY) > 0.99
    assert (offset + lengths <= packing.CAPACITY).all()


def test_mix_keeps_every_document_and_meets_weights(spark):
    rows = [(i, "w " * 50, "big" if i % 10 else "small", None) for i in range(4000)] + [(9999, None, None, None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), repetitions=3.0).toPandas()
    assert set(mixed.doc_id) == {r[0] for r in rows} and mixed.mix_order.between(0, 1.1).all()
    reads = mixed.groupby("source").doc_id.count()
    assert reads["big"] == 3600 and abs(reads["small"] / 400 - 3) < 0.1
    half = mixed[mixed.mix_order < 0.5].groupby("source").doc_id.count() / reads
    assert (half - 0.5).abs().max() < 0.1


def test_columns_named_like_the_operators_own_are_kept(spark):
    """Names that the operators use inside, with values made up for the test."""
    names = ["doc_id", "text", "source", "row", "mix_source", "mix_block", "root", "size"]
    rows = [(i, " ".join(words(20, i // 2)), "s", *(f"{n}{i}" for n in names[3:])) for i in range(6)]
    docs = spark.createDataFrame(rows, names)
    kept = ngram_join.one_of_similar(docs)
    assert kept.columns == names and sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] % 2 == 0]
    mixed = mixing.mix_sources(docs.withColumn("mix_pass", F.lit("x")))
    assert mixed.columns == names + ["mix_pass", "mix_order"] and sorted(map(tuple, mixed.select(names).collect())) == rows


def test_long_white_space_is_encoded_like_any_text():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_000_000 + "b <|endoftext|>"
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert packing.encoder(f"{folder}/byte_bpe_50k.tiktoken")(text) == whole.encode(text, add_special_tokens=False).ids


def test_exponent_meets_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "p double")
    a = mixing.bisect_exponent(shares, entropy=1.0, repetitions=None)
    w = np.array([0.7, 0.2, 0.1]) ** a
    w /= w.sum()
    assert abs(-(w * np.log(w)).sum() - 1.0) < 1e-4


def test_fingerprints_follow_the_next_document(spark):
    rows = near_copies()[:-1]
    got = {r.doc_id: r for r in lz_fingerprint.neighbour_fingerprints(spark.createDataFrame(rows, DOCS)).collect()}
    texts = [r[1] or "" for r in sorted(rows)]
    for i, (doc, *_) in enumerate(sorted(rows)):
        text, after, n = texts[i], texts[(i + 1) % len(texts)], len(texts[i]) // 4
        edited = text[:len(text) - n] + after[:n]
        prints = [lz_fingerprint.fingerprint(t) for t in (text, edited, after)]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert [got[doc].fingerprint, got[doc].edited_fingerprint] == [lz_fingerprint.encoded(p) for p in prints[:2]]
        assert got[doc].near_next == pytest.approx(lz_fingerprint.likeness(prints[0], prints[2]))


def test_archives_round_trip_and_repeat_byte_for_byte(spark, tmp_path):
    page = "<p>" + "é" * 800
    rows = [(1, "http://a/1", page), (5, "http://a/5", page), (3, None, page), (7, "u", "short"), (8, "u", "short"), (9, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifests = [sorted(warc.write_archives(pages, f"file://{tmp_path}/{k}").collect()) for k in "ab"]
    assert manifests[0] == manifests[1]
    got = {r.page_id: r for r in warc.read_archives(spark, f"file://{tmp_path}/a").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), **{i: ("response", None) for i in (7, 8, 9)}}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert got[i].payload is None or bytes(got[i].payload) == raw


def test_archives_keep_different_pages_of_one_id(spark, tmp_path):
    a, b, c = ("<p>" + x * 1200 for x in "abc")
    rows = [(1, "u", a), (1, "u", b), (1, "u", c), (2, "u", a), (3, "u", c), (3, "u", b + "!")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/a")
    got = warc.read_archives(spark, f"file://{tmp_path}/a").collect()
    digest = {hashlib.sha1(x.encode()).hexdigest(): x for x in (a, b, c, b + "!")}
    assert sorted((r.page_id, digest[r.payload_digest], r.refers_to or 0) for r in got) == sorted(
        [(1, a, 2), (1, b, 0), (1, c, 3), (2, a, 0), (3, c, 0), (3, b + "!", 0)])
    assert {bytes(r.payload).decode() for r in got if r.payload is not None} == set(digest.values())


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    x = np.concatenate([base[rng.integers(0, 12, 300)] + rng.normal(scale=0.12, size=(300, 8)), base, base[:5]])
    label = rng.integers(0, 2, len(x))
    rows = [(i, [float(v) for v in r], int(k)) for i, (r, k) in enumerate(zip(x, label))]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    got = {r.vec_id: r for r in vector_dedup.vector_components(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    u = x / np.linalg.norm(x, axis=1)[:, None]
    alike = (u @ u.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(alike, False)
    root = np.arange(len(x))
    for _ in root:
        root = np.where(alike.any(1), np.minimum(root, np.where(alike, root, len(x)).min(1)), root)
    assert [(got[i].n_links, got[i].component_id) for i in range(len(x))] == list(zip(alike.sum(1), root))
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i >= 1000)


def test_vectors_are_not_copied_to_many_blocks(spark, monkeypatch):
    dealt, deal = [], vector_dedup.by_cell
    monkeypatch.setattr(vector_dedup, "by_cell", lambda df, keys: dealt.append(df.count()) or deal(df, keys))
    x = np.random.default_rng(4).normal(size=(3000, 64))
    rows = [(i, v, 0) for i, v in enumerate(x.tolist())]
    found = vector_dedup.vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert found.where("kept and n_links = 0").count() == 3000
    assert dealt[0] <= 2 * 3000


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(vector_dedup, "TILE", 100)
    test_vectors_match_all_pairs(spark)


def labelled(spark):
    """Made-up documents: half hold a rude word, a third are one word over and over."""
    rude, docs, labels = ["grumbo", "grumbel", "grumbt"], [], []
    for i in range(900):
        text = words(60, i) if i % 3 else [WORDS[i % 64]] * 60
        if i % 2:
            text[i % 60] = rude[i % 3]
        docs.append((i, " ".join(text), "s", None))
        labels.append((i, int(i % 3 > 0), i % 2))
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("label, fit, score", [
    ("quality", quality.fit_quality, quality.score_quality), ("toxic", toxicity.fit_toxicity, toxicity.score_toxicity)])
def test_classifiers_on_held_out_documents(spark, label, fit, score):
    docs, labels = labelled(spark)
    model = fit(docs, labels.where("doc_id % 5 > 0"))
    rows = score(docs, model, "found").join(labels, "doc_id").where("doc_id % 5 = 0").select("found.score", label).collect()
    assert np.mean([(r.score >= 0.5) == r[label] for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x " * 99_999)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score(odd, model, "found").select("found.score").collect())
    assert score(odd.limit(0), fit(docs.limit(0), labels), "found").count() == 0


def test_segments_are_maximal():
    assert toxicity.maximal_segments([(0, 2.0), (1, 1.0), (9, 1.0), (10, 5.0)], 0.5) == [(0, 1, 3.0), (9, 10, 6.0)]
    assert toxicity.maximal_segments([(0, 4.0), (2, 4.0)], 0.5) == [(0, 2, 7.5)]
    assert toxicity.maximal_segments([(0, 4.0), (1, -5.0), (2, 4.0)], 0.5) == [(0, 0, 4.0), (2, 2, 4.0)]


def test_segments_equal_every_split_of_made_up_scores():
    """Maximal segments by their definition: the best span, then the same on both sides of it."""
    def split(values, start=0):
        spans = [(sum(values[a:b]), a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
        best = max(spans, key=lambda s: (s[0], s[1] - s[2]), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        total, a, b = best
        return [*split(values[:a], start), (start + a, start + b - 1, total), *split(values[b:], start + b)]

    rng = np.random.default_rng(3)
    for _ in range(300):
        values = rng.normal(-0.3, 2, rng.integers(1, 16)).tolist()
        unknown = rng.random(len(values)) < 0.3
        values = [-0.5 if u else v for u, v in zip(unknown, values)]
        found = toxicity.maximal_segments([(i, v) for i, v in enumerate(values) if not unknown[i]], 0.5)
        assert [s[:2] for s in found] == [s[:2] for s in split(values)]
        assert np.allclose([s[2] for s in found], [s[2] for s in split(values)])


def test_quality_reads_words_and_attention_equals_a_plain_loop():
    text = "The old harbour keeps its boats in long quiet rows until the morning tide returns. " * 9
    coded = codecs.encode(text, "rot13")
    features, bags = quality.encode_passages([text.encode(), coded.encode(), b""])
    assert bags.tolist() == [3, 3, 1] and not features[-1].any()
    model = quality.QualityModel.fresh(np.zeros(quality.N_FEATURES), np.ones(quality.N_FEATURES))
    w, at, logits = model.weights, 0, []
    for n in bags:
        hidden = [np.tanh(x @ w["encode"] + w["encode_0"]) for x in features[at:at + n]]
        gates = [np.exp((np.tanh(h @ w["tanh"]) / (1 + np.exp(-h @ w["sigmoid"]))) @ w["attend"]) for h in hidden]
        logits.append(sum(g * (h @ w["score"]) for g, h in zip(gates, hidden)) / sum(gates) + w["score_0"][0])
        at += n
    assert np.allclose(model.forward(features, bags)["logit"], logits, atol=1e-5)
    assert abs(logits[0] - logits[1]) > 1e-3


def test_license_digests_ignore_layout(spark):
    mit = next(t for n, t in licenses.KNOWN if n == "MIT" and len(t) > 99)
    changed = "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace("LICENSE", "LICENCE").replace("\n", "\n   ")
    rows = [(1, changed), (2, "text\nReleased under the MIT Licence\nmore"), (3, None), (4, mit + " and more"), (5, "...")]
    got = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def wrapped(text: str, width: int) -> str:
    return "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in text.split("\n\n"))


def test_license_digests_ignore_line_breaks_and_holders(spark):
    rows = []
    for name, text in licenses.KNOWN:
        if len(text) > 99:
            title, terms = text.split("\n\n", 1)
            for holder in ("Copyright (c) 2020 Some Body", "Copyright 2019-2021, Some Body. All rights reserved.", "© 2020 Some Body"):
                rows += [(name, wrapped(f"{title}\n\n{holder}\n\n{terms}", width)) for width in (40, 64, 70, 76, 79, 100, 10_000)]
                rows.append((name, " ".join(f"{title} {holder} {terms}".split())))
    # The usual layout of the last paragraph, in which a line starts with "AUTHORS OR COPYRIGHT HOLDERS".
    assert any("\nAUTHORS OR COPYRIGHT HOLDERS" in text for _, text in rows)
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(rows)}


def test_common_licenses_are_known_by_text_and_notice(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    rows = [(path.stem, wrapped(path.read_text("utf-8"), width)) for path in folder.glob("*.txt") for width in (72, 90)]
    assert len({name for name, _ in rows}) == 10
    notices = [
        ("AGPL-3.0", "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Affero "
                     "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n"
                     "# (at your option) any later version."),
        ("Apache-2.0", ' * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in '
                       "compliance with the License."),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("BSD-3-Clause", "// SPDX-License-Identifier: BSD-3-Clause"), ("LGPL-2.1", "Released under the GNU Lesser General Public License v2.1"),
    ]
    rows += [(None, f"Some code\n\n{notice}\n\nmore") for name, notice in notices]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert [got[i].license for i in range(len(rows))] == [name for name, _ in rows]
    assert [got[i].notices for i, (name, _) in enumerate(rows) if name is None] == [[name] for name, _ in notices]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<title>t</title><p>one<p>two<br>three", "one\n\ntwo\nthree"),
    ("a<b>b</b> c<span hidden>no</span><script>no</script><i style='display: none'>no</i>", "ab c"),
    ("<ul><li>a<ul><li>b</ul><li><p>c</ul><ol><li>x<li>y</ol>", "- a\n  - b\n- c\n\n1. x\n2. y"),
    ("<table><tr><th>k<th>long<tr><td>wide cell<td>1</table>after", "k          long\nwide cell  1\n\nafter"),
    ("<pre>  x\n    y</pre>", "  x\n    y"),
    ("<head><title>t</title>\n plain <b>bold</b><p>next", "plain bold\n\nnext"),
    ("<html><head><meta charset=utf-8><title>t</title><style>no</style><a href=x>link</a> and <span>more</span>", "link and more"),
    ("<head><title>t</title><noscript><link href=x></noscript><script>no</script></head> text", "text"),
    ("a<![foo[ b ]]> c<![CDATA[d]]>e", "a ce"),
    ("<table><tr><td rowspan=2>a<td colspan=2>b<td>c<tr><td>d<td>e<td>f</table>", "a  b     c\n   d  e  f"),
    ("<table><tr><td>x" * 1000 + "<p>deep", "x " * 1000 + "deep"),
    ("<div><p>open</div></b>text" + "<div>" * 5000 + "deep", "open\n\ntext\ndeep"),
])
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize("most_bits", [1 << 15, 1 << 27])
def test_texts_are_filtered_before_their_join(spark, most_bits):
    docs = spark.range(20000).selectExpr("id as doc_id", "concat('text ', id) as text")
    keys = docs.where("doc_id % 50 = 0").select(ngram_join._row().alias("row"), F.col("doc_id").alias("signature"))
    found = ngram_join._keyed(docs, keys, most_bits)
    assert {tuple(r) for r in found.collect()} == {(f"text {k}", k) for k in range(0, 20000, 50)}
    assert "ArrowEvalPython" in found._jdf.queryExecution().executedPlan().toString()
