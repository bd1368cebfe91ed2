"""The hash tree manifest against a tree built by hand."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from promptlake.llm.manifest import build_manifest, fold_proof, rank_ids, record_hash, siblings


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def way(tree: list[list[str]], place: int) -> list[str]:
    found = []
    for level in tree[:-1]:
        found += level[place ^ 1:][:1] if place ^ 1 < len(level) else []
        place //= 2
    return found


def manifest(df):
    out = build_manifest(df, "id", "lang", record_hash(F.col("id"), F.col("text")))
    return out.select("*", siblings(F.col("path")).alias("proof"),
                      fold_proof(F.col("presented"), F.col("path")).alias("folded")).collect()


def test_equals_a_tree_built_by_hand(spark):
    # Gaps, negative ids, one group of several blocks, groups of one and of three records.
    ids = {None: [5], "de": [-9, 3, 1 << 40], "en": [i * i for i in range(2500)]}
    rows = [(i, lang, f"text {i}") for lang, group in ids.items() for i in group]
    found = {(r.id, r.leaf): r for r in manifest(spark.createDataFrame(rows, "id long, lang string, text string"))}
    leaf = lambda i: digest(f"{len(str(i))}:{i}", f"{len(f'text {i}')}:text {i}")
    trees = [levels([leaf(i) for i in group]) for group in ids.values()]
    top = levels([t[-1][0] for t in trees])
    assert len(found) == len(rows)
    for nth, (group, tree) in enumerate(zip(ids.values(), trees)):
        for place, i in enumerate(group):
            r = found[i, leaf(i)]
            assert (r.subroot, r.root) == (tree[-1][0], top[-1][0])
            assert r.proof == way(tree, place) + way(top, nth)
            assert r.folded == r.root


def test_changed_record_does_not_lead_to_the_root(spark):
    df = spark.createDataFrame([(i, "en", "a") for i in range(20)], "id long, lang string, text string")
    leaf = record_hash(F.col("id"), F.col("text"))
    changed = F.when(F.col("id") == 7, record_hash(F.col("id"), F.lit("b"))).otherwise(leaf)
    out = build_manifest(df, "id", "lang", leaf, changed)
    wrong = out.where(fold_proof(F.col("presented"), F.col("path")) != F.col("root")).collect()
    assert [r.id for r in wrong] == [7]


def test_repeated_and_missing_ids_share_a_proof(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (2, "en", "b"), (2, "en", "c"), (None, "en", "d"), (None, None, None)]
    schema = "id long, lang string, text string"
    out = manifest(spark.createDataFrame(rows, schema))
    assert sorted(str(r.id) for r in out) == ["1", "1", "2", "2", "None", "None"]
    assert len({(r.id, r.leaf) for r in out}) == 4 and all(r.folded == r.root for r in out)
    again = manifest(spark.createDataFrame(rows[::-1], schema))
    assert {r.root for r in again} == {r.root for r in out}
    other = manifest(spark.createDataFrame([*rows[:3], (2, "en", "x"), *rows[4:]], schema))
    assert {r.root for r in other} != {r.root for r in out}


def test_ignores_clashing_columns_and_takes_empty_tables(spark):
    schema = "id long, lang string, text string, tree string, idx long, size int, hash string, path string"
    df = spark.createDataFrame([(1, "en", "a", "x", 3, 4, "y", "z")], schema)
    plain = manifest(df.select("id", "lang", "text"))
    assert manifest(df) == plain
    assert manifest(df.limit(0)) == []


@pytest.mark.parametrize("bits", [15, 20])
def test_ranks_need_no_order(spark, monkeypatch, bits):
    from promptlake.llm import manifest as module

    monkeypatch.setattr(module, "DIRECTORY_BITS", bits)
    ids = [-(1 << 63), -70, -1, 0, 63, 64, 1 << 30, (1 << 63) - 1]
    df = spark.createDataFrame([("a", i) for i in ids] + [("b", 9)], "tree string, id long")
    got = {(r.tree, r.id): (r.idx, r.size) for r in rank_ids(df).collect()}
    assert got == {("a", i): (n, len(ids)) for n, i in enumerate(ids)} | {("b", 9): (0, 1)}
