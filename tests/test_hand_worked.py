"""Small made-up inputs whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from promptlake.functions.hashing import hash_embedding
from promptlake.operators import search as sr
from promptlake.operators import validation as vd
from promptlake.operators import vectors as vo
from promptlake.sources.corpus import PROMPT_SCHEMA
from promptlake.sources.vector_store import read_vectors, write_vectors

DAY1, DAY2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
GOOD = dict(id="pk_00001", author_reputation=1, version=1, fork_count=0, likes=0, upvotes=0, downvotes=0, views=0,
            uses=0, created_at="2025-01-02T03:04:05Z", title="t", content="Hello {{name}}", category="coding",
            subcategory="unit-tests", tags=["a", "b"], has_placeholders=True, placeholders=["name"],
            difficulty="expert", language="en", target_model="any")


def _prompts(spark, *changes):
    return spark.createDataFrame([tuple((GOOD | c)[f.name] for f in PROMPT_SCHEMA.fields) for c in changes],
                                 PROMPT_SCHEMA)


def test_repairs(spark):
    df = _prompts(
        spark, {},
        dict(id="pk_00002", created_at="2025-01-02 03:04:05", category=" Creative__ Writing ", tags=[" A", None, "b"],
             language="EN ", has_placeholders=False, placeholders=None),
        dict(id="pk_00003", created_at="02/01/2025", category=None, difficulty="medium", content="none",
             has_placeholders=False, placeholders=[None]),
        dict(id="pk_00004", created_at="2025-01-02 03:04:05\n", placeholders=["name", "name"]))
    fixed = vd.repair_records(df)
    rows = {r.id: r for r in vd.failed_rules(fixed).collect()}
    assert (rows["pk_00001"].repaired, rows["pk_00001"].failed_rules) == ([], [])
    two = rows["pk_00002"]
    assert (two.created_at, two.category, two.tags, two.language) == (
        "2025-01-02T03:04:05Z", "creative-writing", ["a", "b"], "en")
    assert (two.has_placeholders, two.placeholders) == (True, ["name"])
    assert two.repaired == ["created_at", "category", "tags", "has_placeholders", "placeholders", "language"]
    assert two.failed_rules == []
    assert rows["pk_00003"].repaired == ["placeholders"]
    assert rows["pk_00003"].failed_rules == ["created_at_iso", "category_format", "difficulty_value"]
    assert rows["pk_00004"].repaired == []
    again = vd.repair_records(fixed.drop("repaired"))
    assert again.where(F.size("repaired") > 0).count() == 0


def _fruit(spark):
    """Four documents in each configuration, and six requests in two wordings."""
    texts = ["red apple", "red pear", "red plum", "red fig"]
    docs = spark.createDataFrame([(c, f"d{i}", t, "fruit", ["x"]) for c in ("config_a", "config_b") for i, t in enumerate(texts)],
                                 "config string, id string, text string, category string, tags array<string>")
    log = spark.createDataFrame([(i, 1, DAY1, DAY1, "Red  pear", "config_a" if i % 2 else "config_b", i, None, None)
                                 for i in range(6)],
                                "request_id long, session_id long, issued_at timestamp, received_at timestamp, "
                                "query_text string, config string, top_k int, filter_category string, filter_tag string")
    return log, docs.withColumn("embedding", hash_embedding("text")).drop("text")


def test_vector_health(spark):
    nan = float("nan")
    rows = [("a", [3.0, 4.0], DAY1), ("a", [3.0, 4.0], DAY1), ("a", [6.0, 8.0], DAY2), ("b", None, DAY1),
            ("c", [1.0], DAY1), ("d", [nan, 1.0], DAY1), ("e", [0.0, 0.0], DAY1), ("z", [0.0, 1.0], DAY1)]
    vectors = spark.createDataFrame([(i, "m", "config_a", v, at) for i, v, at in rows],
                                    "id string, model string, config string, embedding array<float>, encoded_at timestamp")
    ids = spark.createDataFrame([(i,) for i in "abcdef"], "id string")
    got = vo.validate_vectors(vectors, ids, dim=2).first().asDict()
    assert got == dict(model="m", config="config_a", rows=8, repeated_rows=1, null_vectors=1, wrong_dimension=1,
                       non_finite=1, zero_vectors=1, valid_ids=2, orphan_ids=1, missing_ids=5, min_norm=1.0,
                       max_norm=10.0)
    assert tuple(vo.embedding_shape(vectors).first()) == ("m", "config_a", 7, 1, 2, 5)
    assert {r.id: r.embedding for r in vo.usable_vectors(vectors, dim=2).collect()} == {"a": [6.0, 8.0], "z": [0.0, 1.0]}
    counts = {tuple(r) for r in vo.alignment_counts(ids, vectors, "m").collect()}
    assert counts == {("metadata", 6, 0, 0), ("vectors_config_a", 5, 1, 2), ("vectors_config_b", 0, 0, 6)}


def test_compare_rankings(spark):
    hits = spark.createDataFrame(
        [("config_a", 1, 1, "p"), ("config_a", 1, 2, "q"), ("config_b", 1, 1, "q"), ("config_b", 1, 2, "r"),
         ("config_b", 1, 3, "p"), ("config_a", 2, 1, "p")], "config string, query_id long, rank long, id string")
    got = {r.query_id: tuple(r)[1:] for r in sr.compare_rankings(hits).collect()}
    # Query 1: p moved by 2 places and q by 1; 2 of 3 ids are common.
    assert got == {1: (2, 3, 2, pytest.approx(2 / 3), 1.5), 2: (1, 0, 0, 0.0, None)}


def test_rerank_by_engagement(spark):
    hits = spark.createDataFrame([("c", 1, 1, "a", 0.9), ("c", 1, 2, "b", 0.88)],
                                 "config string, query_id long, rank long, id string, score double")
    engagement = spark.createDataFrame([("a", -5, None, 0, 0), ("b", 3, 0, 0, 0), ("other", 7, 0, 0, 0)],
                                       "id string, likes long, upvotes long, views long, uses long")
    members = spark.createDataFrame([("c", i) for i in ("a", "b", "other")], "config string, id string")
    got = [tuple(r)[2:] for r in sr.rerank_by_engagement(hits, engagement, members).orderBy("rank").collect()]
    # b has ln(4) / ln(8) = 2/3 of the likes bonus of 0.05; a has none.
    assert math.isclose(math.log(4) / math.log(8), 2 / 3)
    assert got == [(1, "b", 0.88, 0.913333), (2, "a", 0.9, 0.9)]


def test_one_configuration_is_written_by_many_tasks(spark, tmp_path):
    vectors = spark.range(20_000, numPartitions=8).select(
        F.format_string("pk_%05d", "id").alias("id"), F.lit("m").alias("model"), F.lit("config_a").alias("config"),
        F.transform(F.sequence(F.lit(1), F.lit(32)), lambda x: F.rand(7).cast("float")).alias("embedding"))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "256k")
    try:
        write_vectors(vectors, str(tmp_path / "v"))
    finally:
        spark.conf.unset(key)
    back = read_vectors(spark, str(tmp_path / "v"), config="config_a")
    assert back.select(F.input_file_name()).distinct().count() > 1
    assert back.count() == 20_000
