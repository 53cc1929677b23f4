"""Operators on single texts, against plain regular expressions and brute force. All texts are made up."""

from __future__ import annotations

import collections
import math
import random
import re
import string
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from citypanel.llm import decontamination, passages, personal_data, secret_scan, toxicity
from citypanel.llm.shingles import shingle_sequence


def _found(pattern: str, text: str, keep=lambda match: True) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text) if keep(m)]


def test_personal_data_equals_a_scan_of_every_place():
    rng = random.Random(1)
    parts = ["a", "é", "@", ".", "+", "-", " ", "(", ")", "1", "22", "255", "256", "4111111111111111", "b.c", "x@y.zz", "+1 (555) 123-4567"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        spans = personal_data.personal_spans(text)
        want = {
            "email": _found(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
            "ip": _found(r"[0-9]+(\.[0-9]+){3}", text, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            "card": _found(r"[0-9]([ -]?[0-9])+", text, lambda m: 12 <= len(d := re.sub("[ -]", "", m[0])) <= 19
                           and personal_data.passes_luhn(d)),
            "phone": _found(r"\+[0-9][ ().0-9-]+[0-9]", text, lambda m: 9 <= len(re.findall("[0-9]", m[0])) <= 15),
        }
        for kind, places in want.items():
            assert [s[1:] for s in spans if s[0] == kind] == places, (kind, text)


def test_accounts_logins_and_redaction():
    text = "IBAN: GB82 WEST 1234 5698 7654 32, see https://ann:pw@host.example/x or a@b.co"
    assert personal_data.redact(text) == "IBAN: <account>, see https://<login>/x or <email>"
    assert personal_data.redact(None) is None and personal_data.personal_spans("") == []


def test_secrets_in_code_points(spark):
    texts = {1: 'é𝄞 Token = "abcdefghijkl" x', 2: "AKIAABCDEFGHIJ1234 " + "0a" * 9, 3: "key Zx8Kp2Lw9Qv4Rt7Ys1Bn6Mc3 end",
             4: "password: short, then zzzzzzzzzzzzzzzzzzzzzzzzzzzz1", 5: None, 6: "", 7: "/usr/local/share/doc/python3/readme-first"}
    rows = spark.createDataFrame(list(texts.items()), "id int, text string")
    got = {r.id: [tuple(s) for s in r.spans] for r in rows.select("id", secret_scan.secrets(F.col("text")).alias("spans")).collect()}
    assert got == {1: [("assign", 3, 24)], 2: [("access", 0, 18), ("hex", 19, 37)], 3: [("entropy", 4, 28)],
                   4: [], 5: [], 6: [], 7: []}


def test_least_edit_distance_of_a_stretch():
    def plain(item: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    rng = random.Random(2)
    for _ in range(500):
        item, text = ("".join(rng.choices("abc", k=rng.randrange(1, 12))) for _ in range(2))
        assert decontamination.best_distance(item, text) == plain(item, text)


def test_benchmark_items_are_found_with_edits(spark):
    item = "The quick brown fox jumps over the lazy dog near the old river bank at noon"
    docs = [(1, f"before {item} after"), (2, f"x {item.replace('brown', 'brwn').upper()} y"), (3, "nothing here"),
            (4, None), (4, ""), (5, item[:40]), (1, f"before {item} after")]
    documents = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "nothing here"), (None, "")], "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.benchmark_matches(documents, benchmark).collect())
    assert got == [(1, 7, 0), (1, 7, 0), (2, 7, 1)]
    assert decontamination.benchmark_matches(documents, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    docs = [(1, "So: how tall is  he? Tall."), (2, "show tall is he"), (3, "how tall is her"), (4, "how tal is he"), (5, "how tall is he")]
    items = spark.createDataFrame([(1, "How tall is he"), (2, "tall is he")], "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 0), (5, 1, 0)]


def test_compact_windows_cover_every_subsequence_once():
    rng = random.Random(3)
    for _ in range(100):
        texts = [passages.hashed(shingle_sequence(" ".join(rng.choices("abcdef", k=k)), 2), 0) for k in (30, 4, 20)]
        hashes = np.concatenate([part for text in texts for part in (text, np.zeros(1, dtype=np.uint64))])
        windows = list(zip(*passages.compact_windows(hashes, least=5)))
        for start in range(len(hashes)):
            for end in range(start + 5, len(hashes) + 1):
                holding = [c for left, c, right in windows if left <= start <= c < end <= right + 1]
                if (hashes[start:end] == 0).any():
                    assert not holding
                else:
                    assert len(holding) == 1 and hashes[holding[0]] == hashes[start:end].min()
    assert len(passages.compact_windows(np.full(10_000, 2**40, dtype=np.uint64))[0]) < 1000


@pytest.mark.parametrize("odd", [None, "", "a", "𝄞" * 3])
def test_toxicity_features_of_odd_texts(odd):
    assert len(set(toxicity.ngram_buckets(odd).tolist())) == len(toxicity.ngram_buckets(odd))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    words = ["river", "stone", "cloud", "lamp", "green", "walks", "seven", "paper"]
    rows = []
    for i in range(400):
        body = rng.choices(words, k=40)
        if i % 4 == 0:
            body[rng.randrange(40)] = "grumblehead"  # an invented insult
        rows.append((i, " ".join(body), int(i % 4 == 0)))
    rows += [(None, None, 1), (1000, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.filter("doc_id < 300").select("doc_id", "toxic"))
    scored = table.select("doc_id", "toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored if r.doc_id is not None and 300 <= r.doc_id < 400)
    assert toxicity.fit_toxicity(table.limit(0), table.limit(0)).score("x") == 0.5


def _has_random_window(text: str) -> bool:
    """Every window of every character class, counted anew."""
    def entropy(window: str) -> float:
        return -sum(c / len(window) * math.log2(c / len(window)) for c in collections.Counter(window).values())

    if re.search(secret_scan.ALLOWED.replace("++", "+"), text):
        return False
    classes = secret_scan.CLASSES if re.search("[0-9]", text) else (
        [secret_scan.LETTERS_ONLY] if re.search(secret_scan.MIXED_CASE, text) else [])
    windows = [text[at : at + secret_scan.WINDOW] for at in range(len(text) - secret_scan.WINDOW + 1)]
    return any(set(w) <= set(symbols) and entropy(w) >= limit - 1e-9 for symbols, limit in classes for w in windows)


def test_random_strings_equal_a_count_of_every_window(spark):
    rng = random.Random(6)
    classes = ["0123456789", "0123456789abcdef", "abc1", "aBcDeFgHiJkLmNoP", string.ascii_letters, string.ascii_letters + "0123456789+/"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(20, 45))) for _ in range(150) for symbols in classes]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").repartition(8)
    got = {r.text: r.random for r in rows.select("text", secret_scan.is_random(F.col("text")).alias("random")).collect()}
    assert got == {text: _has_random_window(text) for text in texts}
    assert 100 < sum(got.values()) < 800


def test_keys_of_letters_or_with_slashes_are_secrets_but_words_and_paths_are_not(spark):
    texts = ["qWZRtYpLkjhGFDsxcVbNmQaz", "kX9/vB2nQ7sLwE4tRy+Up/aZ8cD3fGh6JmN1",  # made-up keys
             "InternationalizationOfTheDocuments", "/usr/local/Share/doc/README", "averyveryveryverylongwordindeed"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [len(r[0]) for r in rows.select(secret_scan.secrets(F.col("text"))).collect()] == [1, 1, 0, 0, 0]


def test_secrets_in_very_long_texts_take_seconds(spark):
    many = "token=abcdefghijklmno " * 10_000 + "0123456789abcdef0 " * 10_000  # made-up values
    texts = ["wordsandmore" * 80_000, "xy1" * 300_000 + " " + "ab1" * 300_000, many, many, "ab/" * 300_000, "\uffff" * 30, None, ""]
    rows = spark.createDataFrame([(text, "clash") for text in texts], "text string, kind string")
    found = rows.select(secret_scan.secrets(F.col("text")).alias("spans"))
    started = time.monotonic()
    got = [r.spans for r in found.collect()]
    assert time.monotonic() - started < 60
    assert [len(spans) for spans in got] == [0, 1, 20_000, 20_000, 0, 0, 0, 0]
    assert tuple(got[2][-1]) == ("hex", len(many) - 18, len(many) - 1)
    assert rows.limit(0).select(secret_scan.secrets(F.col("text"))).count() == 0
