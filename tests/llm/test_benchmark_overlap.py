"""Benchmark passages in documents against a plain search of every document."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from promptlake.llm import benchmark_overlap as bo

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs, items):
    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            phrases.setdefault(tuple(w[i:i + 10]), set()).add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in phrases:
                    hit |= set(range(i, i + size))
                    found |= phrases[tuple(w[i:i + size])]
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def search(spark, docs, items, **options):
    d = spark.createDataFrame(docs, "doc long, body string").selectExpr("*", "1 as shard", "2 as first", "3 as phrase")
    i = spark.createDataFrame(items, "item long, body string").selectExpr("*", "1 as phrase")
    return sorted(map(tuple, bo.benchmark_overlap(d, "doc", "body", i, "item", "body", **options).collect()), key=str)


@pytest.mark.parametrize("shard_bytes,places", [(1 << 21, 1 << 21), (200, 5)])
def test_equals_a_plain_search(spark, monkeypatch, shard_bytes, places):
    monkeypatch.setattr(bo, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(bo, "PLACES_PER_STEP", places)
    draw = random.Random(4)
    # Few different words, so that phrases overlap, repeat and nearly match.
    text = lambda n: " ".join(draw.choice(["the", "The", "of", "é", "7"]) for _ in range(n))
    items = [(1, text(14)), (2, "the, of!"), (3, ""), (4, None), (None, "é é 7"), (5, "the " * 30), (6, "absent words")]
    items.append((7, items[0][1]))
    docs = [(i, text(draw.randrange(60))) for i in range(40)]
    docs += [(40, items[0][1]), (40, items[0][1]), (None, f"x {items[0][1]} y"), (41, None), (42, ""), (43, "the " * 5000)]
    assert search(spark, docs, items) == plain_search(docs, items)


def test_phrase_does_not_cross_documents(spark):
    assert [r[2] for r in search(spark, [(1, "one two"), (2, "three four")], [(1, "two three")])] == [0, 0]


def test_near_matches(spark):
    docs = [(1, "a b c d"), (2, "a b x c d"), (3, "a x y z b c d"), (4, "d c b a")]
    hits = {slop: [r[0] for r in search(spark, docs, [(1, "a b c d")], slop=slop) if r[2]] for slop in (0, 1, 3, 6)}
    assert hits == {0: [1], 1: [1, 2], 3: [1, 2, 3], 6: [1, 2, 3, 4]}


def test_many_phrase_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(bo, "PHRASES_PER_BLOCK", 3)
    docs = [(i, f"w{i} w{i + 1} w{i + 2}") for i in range(12)]
    items = [(i, f"w{i} w{i + 1}") for i in range(0, 12, 2)]
    assert search(spark, docs, items) == plain_search(docs, items)
    assert search(spark, docs, []) == plain_search(docs, [])
    assert search(spark, [], items) == []


def test_word_hashes_of_text_without_words():
    import pyarrow as pa

    hashes, counts = bo.word_hashes(pa.array(["", "...", "A-b"]))
    assert len(hashes) == 2 and np.array_equal(counts, [0, 0, 2])


def test_tasks_hold_few_shards_of_the_index_at_once(spark, monkeypatch):
    import pyarrow.parquet as pq

    monkeypatch.setattr(bo, "SHARD_BYTES", 100)
    docs = spark.range(0, 60, 1, 1).selectExpr("id", "repeat('some words ', 20) as body")
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in bo.index_words(docs, "id", "body").inputFiles()]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == 60 and max(groups) <= bo.SHARDS_AT_ONCE
