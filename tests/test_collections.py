"""Collections: create once, add only new ids, refuse bad loads, fetch by id."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from promptlake.operators.collections import (
    CollectionError, add_to_collection, create_collection, get_records, open_collection, refresh_collection)
from promptlake.runtime import work_root

SCHEMA = ("id string, document string, embedding array<float>, "
          "metadata struct<title:string,category:string,subcategory:string,tags:array<string>>")


def _records(spark, ids, dim=3, doc="d"):
    return spark.createDataFrame([(i, f"{doc}{i}", [1.0] * dim, ("t", "c", None, ["x", None])) for i in ids], SCHEMA)


def _path(spark):
    return f"{work_root(spark)}/collections-test/{uuid.uuid4().hex}"


def test_add_twice_changes_nothing(spark):
    path = _path(spark)
    create_collection(_records(spark, [f"pk_{i:05d}" for i in range(150)]), path, 3)
    batch = _records(spark, [f"pk_{i:05d}" for i in range(100, 250)], doc="new")
    assert add_to_collection(batch, path, 3) == 100
    assert add_to_collection(batch, path, 3) == 0
    stored = open_collection(spark, path)
    assert stored.count() == 250
    kept = get_records(stored, ["pk_00120", "pk_missing", "pk_00120"]).collect()
    assert [(r.id, r.document) for r in kept] == [("pk_00120", "dpk_00120")]


def test_bad_loads_fail(spark):
    path = _path(spark)
    create_collection(_records(spark, ["a", "b"]), path, 3)
    with pytest.raises(CollectionError):
        create_collection(_records(spark, ["c"]), path, 3)
    with pytest.raises(CollectionError):
        add_to_collection(_records(spark, ["c", "c"]), path, 3)
    with pytest.raises(CollectionError):
        add_to_collection(_records(spark, ["d"], dim=2), path, 3)
    assert sorted(r.id for r in open_collection(spark, path).collect()) == ["a", "b"]


def test_fetch_with_chosen_fields(spark):
    path = _path(spark)
    coll = create_collection(_records(spark, ["a", "b"]), path, 3)
    ids = spark.createDataFrame([("b",), ("b",), ("zz",)], "id string")
    got = get_records(coll, ids, ["embedding"]).collect()
    assert [(r.id, list(r.embedding)) for r in got] == [("b", [1.0, 1.0, 1.0])]


def test_refresh_encodes_only_new_and_changed_texts(spark):
    stored = create_collection(_records(spark, ["same", "moved", "edited", "absent"]), _path(spark), 3)
    meta = ("t", "c", None, ["x", None])
    delivered = spark.createDataFrame(
        [("same", "dsame", meta), ("moved", "dmoved", ("t", "other", None, [])), ("edited", None, meta),
         ("fresh", "four", meta)], "id string, document string, " + SCHEMA[SCHEMA.index("metadata"):])

    def text(document, metadata):
        return F.coalesce(document, F.lit(""))

    def encode(texts):
        return F.array(F.length(texts).cast("float"))

    fresh = refresh_collection(stored, delivered, _path(spark), text, encode)
    got = {r.id: (r.document, r.metadata.category, list(r.embedding), r.change) for r in fresh.collect()}
    assert got == {"same": ("dsame", "c", [1.0] * 3, "unchanged"), "moved": ("dmoved", "other", [1.0] * 3, "updated"),
                   "edited": (None, "c", [0.0], "reencoded"), "absent": ("dabsent", "c", [1.0] * 3, "unchanged"),
                   "fresh": ("four", "c", [4.0], "new")}
    again = refresh_collection(fresh.drop("change"), delivered, _path(spark), text, encode)
    assert {r.change for r in again.collect()} == {"unchanged"}
    assert again.drop("change").exceptAll(fresh.drop("change").select(*again.drop("change").columns)).count() == 0
