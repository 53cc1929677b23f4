"""Spelling variants, phrases and the language model, against plain counts. All texts are made up."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from citypanel.llm import collocations as phrases
from citypanel.llm import language_model as model
from citypanel.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abcé𝄞", k=rng.randrange(1, 6))): rng.randrange(1, 400) for _ in range(300)}
    words |= {"x" * 500: 100, "x" * 499: 9, "x" * 250 + "y" + "x" * 249: 7}
    words |= {"qqqqqqqqqq"[: 6 + i]: 3 * 5**i for i in range(5)}  # each the form of the one before
    odd = [(None, 5), ("", 5), ("nothing", None)]
    halves = [(w, n - n // 2) for w, n in words.items()] + [(w, n // 2) for w, n in words.items()]
    table = spark.createDataFrame(halves + odd, "word string, n long").withColumn("near", F.lit("clash"))
    near = {a: [b for b in words if _one_edit(a, b)] for a in words}
    best = {a: min(bs, key=lambda b: (-words[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if words[b] >= 5 * words[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert any(form.get(f) for f in form.values())
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_vocabulary_counts_whole_texts(spark):
    texts = [("Straße straße naïve-NAÏVE",), ("straße " * 3000,), (None,), ("",), ("12 short",)]
    table = spark.createDataFrame(texts, "text string")
    assert {tuple(r) for r in spelling.vocabulary(table, letters=5, least=2).collect()} == {("straße", 3002)}


@pytest.mark.parametrize("held", [7, 10**6])
def test_collocations_equal_plain_counts(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "MOST_PHRASES", held)
    rng = random.Random(2)
    marks = [" ", " ", " ", "\t", " . ", ",", "\n", "  "]
    rows = [(rng.choice(["en", "fr", None]), "".join(w + rng.choice(marks) for w in rng.choices(
        ["New", "york", "CITY", "é", "is", "big"], weights=[6, 5, 4, 1, 1, 1], k=rng.randrange(40)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("de", "..."), (None, "new york " * 5000)]
    counts: dict = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            words = tuple(re.findall("[^ \t]+", piece))
            for size in (1, 2, 3):
                counts[lang or "und"].update(words[i : i + size] for i in range(len(words) - size + 1))
    want = set()
    for lang, found in counts.items():
        often = {p: n for p, n in found.items() if len(p) > 1 and n >= 10}
        absorbed = {part for p, n in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * n >= found[part]}
        ranked = []
        for p in often.keys() - absorbed:
            score, cut = min((10**6 * often[p] ** 2 // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -often[p], " ".join(p), found[p[:cut]], found[p[cut:]]))
        total = sum(n for p, n in found.items() if len(p) == 1)
        want |= {(lang, i, p, -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:20], 1)}
    table = spark.createDataFrame(rows, "lang string, text string").withColumn("first", F.lit("clash"))
    assert {tuple(r) for r in phrases.collocations(table, most=20).collect()} == want
    assert phrases.collocations(table.limit(0)).count() == 0


def test_containers_burst_without_losing_counts():
    rng = np.random.default_rng(3)
    trie, want = phrases.PhraseTrie(burst=4), Counter()
    for _ in range(20):
        added = rng.integers(1, 9, 500) | rng.integers(0, 3, 500) << 21 | rng.integers(0, 2, 500) << 42
        trie.add(added)
        want.update(added.tolist())
    assert trie.held == len(want)
    runs = list(trie.spill())
    assert all((np.diff(run) > 0).all() for run, _ in runs) and trie.held == 0
    assert Counter({int(p): int(n) for run in runs for p, n in zip(*run)}) == want


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(4)
    start, moves, emits = rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, size=3), rng.dirichlet([1] * 5, size=3).T
    states = model.States(start, moves, emits)
    texts = [rng.integers(0, 5, size=n).astype(np.int32) for n in (4, 1, 6)]
    uses = np.zeros((5, 3))
    for text, got in zip(texts, states.forward(texts)):
        total, seen = 0.0, np.zeros((5, 3))
        for path in itertools.product(range(3), repeat=len(text)):
            chance = start[path[0]] * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
            chance *= np.prod([emits[symbol, state] for symbol, state in zip(text, path)])
            total += chance
            for symbol, state in zip(text, path):
                seen[symbol, state] += chance
        uses += seen / total
        assert got == pytest.approx(np.log10(total))
    expected = states.expected_uses(sorted(texts, key=len, reverse=True))
    assert expected[2] == pytest.approx(uses)
    assert expected[0].sum() == pytest.approx(3) and expected[1].sum() == pytest.approx(sum(map(len, texts)) - 3)


def test_language_model_learns_what_word_counts_miss(spark, monkeypatch):
    monkeypatch.setattr(model, "COMMON_WORDS", 30)
    monkeypatch.setattr(model, "SYMBOLS", 20)
    rng = random.Random(5)
    languages = [["".join(rng.choices(letters, k=5)) for _ in range(25)] for letters in ("abcd", "wxyz")]
    rows = [(i, " ".join(rng.choices(languages[i % 2], k=rng.randrange(5, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "unseen " * 20_000), (303, rows[3][1].upper()), (3, rows[3][1]), (None, "abc")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash"))
    held_out = F.col("doc_id") % 4 == 2
    got = model.text_likelihoods(table, held_out).collect()
    counts = Counter(w for i, t in rows if i is None or i % 4 != 2 for w in [*(t or "").lower().split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and by_id[3].score == by_id[303].score
    for i, text in rows:
        words = [*(text or "").lower().split(), "\n"]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        row = by_id[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base)
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)
    assert model.text_likelihoods(table.limit(0), held_out).count() == 0
    assert len(model.text_likelihoods(table.limit(3), F.lit(True)).collect()) == 3


def test_spelling_variants_send_no_vocabulary_through_the_driver(spark):
    counts = spark.createDataFrame([("container", 100), ("containr", 5), ("contaner", 1), ("street", 7)], "word string, n long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # a join that broadcasts a table fails
    try:
        got = {r.word: r.root for r in spelling.spelling_variants(counts).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert got == {"container": "container", "containr": "container", "contaner": "container", "street": "street"}
