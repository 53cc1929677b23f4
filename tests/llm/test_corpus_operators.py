"""Operators that compare or arrange rows, against brute force. All texts and calls are made up."""

from __future__ import annotations

import os
import random
import time

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citypanel.llm import neighbours, passages
from citypanel.llm.neighbours import nearest
from citypanel.llm.packing import document_ids, packed, token_pieces
from citypanel.llm.passages import common_passages, repeated_passages
from citypanel.llm.shingle_join import similar_documents
from citypanel.llm.storage import stored, with_ids
from citypanel.llm.token_files import token_documents
from citypanel.llm.tool_calls import linked_calls


def _words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(count)]


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(5)
    base, rows = _words(rng, 120), []
    for i in range(60):
        text = list(base) if i < 40 else _words(rng, 60)
        for _ in range(rng.randrange(5)):
            text[rng.randrange(len(text))] = _words(rng, 1)[0]
        rows.append((i, " ".join(text)))
    rows += [(60, rows[3][1]), (61, rows[3][1].upper()), (62, ""), (63, None), (64, "one two"), (65, "ONE  two"), (None, "one two")]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table).collect()}
    assert got.pop(None) == (1, None)
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert similar_documents(table.limit(0)).count() == 0


def test_rows_of_few_ids_are_found_without_a_shuffle_of_texts(spark):
    rows = spark.range(20_000).select((F.col("id") * 7 - 50_000).alias("doc_id"), F.lit("some text").alias("text"))
    rows = rows.unionByName(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    ids = rows.filter("doc_id % 20 = 0").select("doc_id")
    found = with_ids(rows, ids)
    assert ids.exceptAll(found.select("doc_id")).isEmpty()
    assert ids.count() <= found.count() < ids.count() + 20
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "rightHint=(strategy=broadcast)" in plan


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if "shuffle_" in name}

    before = shuffle_files()
    table = stored(spark.range(10_000).groupBy((F.col("id") % 1000).alias("key")).count(), "counts")
    deadline = time.time() + 20
    while shuffle_files() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert table.count() == 1000


def test_repeated_passages(spark):
    rng = random.Random(6)
    passage = _words(rng, 60)
    edited = [*passage[:30], "other", *passage[31:]]
    docs = [(i, " ".join(_words(rng, 80) + part + _words(rng, 40)))
            for i, part in enumerate([passage, [], passage, edited, passage[:20]])] + [(9, None), (None, " ".join(passage))]
    got = {(r.doc_id, r.other_id): r for r in repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert set(got) == {(2, 0), (3, 0)}
    assert (got[2, 0].start, got[2, 0].end, got[2, 0].other_start, got[2, 0].similarity) == (80, 140, 80, 1.0)


def test_passages_whose_pieces_stand_in_earlier_documents(spark):
    rng = random.Random(26)
    docs, want = [], set()
    for i in range(0, 120, 4):
        passage = _words(rng, 50 + i % 3)
        for k, part in enumerate([passage[:45], passage[5:], passage, passage]):
            docs.append((i + k, " ".join(_words(rng, 30) + part[: 49 if k < 2 else None] + _words(rng, 30))))
        want.add((i + 3, i + 2))
    got = {(r.doc_id, r.other_id) for r in repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert want <= got


def test_edited_passages_whose_pieces_stand_in_earlier_documents(spark):
    rng = random.Random(27)
    docs, want = [], set()
    for i in range(0, 160, 4):
        passage = _words(rng, 60)
        edited = [*passage[:30], "other", *passage[31:]]
        for k, part in enumerate([passage[:30], passage[31:], passage, edited]):
            docs.append((i + k, " ".join(_words(rng, 30) + part + _words(rng, 30))))
        want.add((i + 3, i + 2))
    got = {(r.doc_id, r.other_id) for r in repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == want


def test_only_documents_to_compare_are_fetched_again(spark, monkeypatch):
    rng, fetched, slices = random.Random(28), [], passages._slices
    passage = _words(rng, 60)
    docs = [(i, " ".join(_words(rng, 80) + (passage if i in (3, 30) else []))) for i in range(40)]
    monkeypatch.setattr(passages, "_slices", lambda ranges, rows: fetched.append(rows.count()) or slices(ranges, rows))
    got = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.other_id) for r in got] == [(30, 3)]
    assert max(fetched) == 2


def test_common_passages_despite_earlier_phrases():
    rng = random.Random(16)
    for gap in range(20, 71, 5):
        passage, other = (np.array([rng.getrandbits(62) for _ in range(n)]) for n in (56, 300))
        phrase = passage[20:30]
        there = np.concatenate([other[:40], phrase, other[40 : 40 + gap], passage, other[200:230]])
        here = np.concatenate([other[230:260], passage, other[260:300]])
        at = 50 + gap
        assert common_passages(here, there) == [(30, 86, at, at + 56, 1.0)]
        twice = np.concatenate([passage[:30], other[:60], there])
        assert common_passages(here, twice) == [(30, 86, at + 90, at + 146, 1.0)]
    assert common_passages(here, there[:0]) == common_passages(here[:0], there) == []


def test_packing_round_trip(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(7)
    docs = [(i, " ".join(_words(rng, rng.randrange(60)))) for i in range(80)] + [(80, None), (81, ""), (81, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("offset", F.lit("clash"))
    rows = packed(token_pieces(table, vocabulary, 64, keep_ids=True), 64).collect()
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append(row)
    for members in sequences.values():
        at = 0
        for row in sorted(members, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 64
    for i, text in docs[:80]:
        ids = [x for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece) for x in r.ids]
        assert ids == document_ids(text, vocabulary).tolist()
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packed(token_pieces(table.limit(0), vocabulary, 64), 64).count() == 0


def test_byte_vocabulary_equals_the_tokenizer_file():
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("", "Hello  world\n\n don't", "éàü 中文 𝄞 12345", "a<|endoftext|>b", " " * 50):
        want = [*reference.encode(text, add_special_tokens=False).ids, 0]
        assert document_ids(text, os.path.join(folder, "byte_bpe_50k.tiktoken")).tolist() == want


def test_very_long_runs_of_blanks_have_the_ids_of_the_tokenizer_file():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 2_000_000, " " * 2_000_000 + "x", "a" + " \n" * 30_000 + "b" + "\t" * 50_000 + " 's " + " " * 50_001 + "7"):
        ids = document_ids(text, os.path.join(folder, "byte_bpe_50k.tiktoken")).tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_token_documents_across_blocks(spark, tmp_path):
    tokens = np.array([5, 6, 0, 0, 7, 8, 9, 10, 11, 12, 0, 3], dtype="<u2")
    (tmp_path / "a.bin").write_bytes(tokens.tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    for block in (2, 6, 1000):
        rows = token_documents(spark, str(tmp_path), 0, block_bytes=block).orderBy("start").collect()
        assert [(r.start, r.tokens, r.closed) for r in rows] == [(0, 2, True), (3, 0, True), (4, 6, True), (11, 1, False)]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame(
        [(1, 5, "c", "b", "add", '{"y": 2, "x": 1}'), (1, 3, "b", "a", "add", '{"x": "1"}'), (1, 1, "a", None, "add", "{"),
         (1, 7, "p", "q", "none", "{}"), (1, 8, "q", "p", "add", '{"x": 1}'), (None, 1, None, None, None, None)],
        "conv_id long, turn long, call_id string, parent_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 6, "c", "3"), (1, 9, "c", "late"), (1, 2, "zz", "lost"), (None, 1, None, None)],
                                    "conv_id long, turn long, call_id string, content string")
    schemas = {"add": {"properties": {"x": {"type": "integer"}}, "required": ["x"]}}
    rows = linked_calls(calls, results, schemas).collect()
    alone = [r for r in rows if r.call is None]
    assert {(r.call_id, r.turn, r.linked, r.problem, r.depth) for r in alone} == {
        (i, t, False, "no call for this result", None) for i, t in (("zz", 2), (None, 1))}
    assert '"content":"lost"' in next(r.result for r in alone if r.call_id)
    got = {r.call_id: r for r in rows if r.call is not None}
    assert {k: r.depth for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "p": None, "q": None, None: None}
    assert [got[k].problem for k in "abcp"] == ["arguments are not JSON", "x is not integer", None, "unknown tool"]
    assert got["c"].result == '{"content":"3","role":"tool","tool_call_id":"c"}' and got["a"].result is None
    assert '"arguments":"{\\"x\\":1,\\"y\\":2}"' in got["c"].call


def test_tool_calls_with_odd_arguments(spark):
    deep = "[" * 100_000 + "]" * 100_000
    calls = spark.createDataFrame(
        [(1, i, str(i), None, "add", text) for i, text in enumerate(['{"x": null}', '{"x": true}', '{"x": 1}', deep, ""])],
        "conv_id long, turn long, call_id string, parent_id string, name string, arguments string").withColumn("content", F.lit("clash"))
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    schemas = {"add": {"properties": {"x": {"type": ["integer", "null"]}}}}
    got = {r.turn: r.problem for r in linked_calls(calls, results, schemas).collect()}
    assert got == {0: None, 1: "x is not integer or null", 2: None, 3: "arguments are nested too deeply", 4: "arguments are not JSON"}
    assert linked_calls(calls.limit(0), results, schemas).count() == 0


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(400, 8)).astype(np.float32)
    data[50:80] = data[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list[int]] = {}
    for row in nearest(table, F.col("vec_id") % 25 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for query, answers in got.items():
        distance = np.sqrt(((data.astype(float) - data[query]) ** 2).sum(1))
        order = [int(i) for i in np.lexsort((np.arange(400), distance)) if i != query][:10]
        hits += len(set(answers) & set(order))
    assert len(got) == 16 and hits >= 0.95 * 160
    assert got[50] == list(range(51, 61))
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbour_graph_recovers_from_poor_first_links(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROTATIONS", 3)
    monkeypatch.setattr(neighbours, "BLOCK", 25)
    data = np.random.default_rng(18).normal(size=(3000, 12))
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "node long, vector array<double>")
    links = {(r.src, r.dst) for r in neighbours.neighbour_graph(nodes).collect()}
    squares = (data * data).sum(1)
    distances = squares[:, None] + squares[None, :] - 2 * data @ data.T
    np.fill_diagonal(distances, np.inf)
    near = np.argsort(distances, axis=1)[:, :10]
    assert sum((i, int(j)) in links for i, row in enumerate(near) for j in row) >= 0.95 * near.size
