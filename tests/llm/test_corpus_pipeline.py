"""The pipeline's stages on a small table with odd rows; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from promptlake.runtime import fresh_dir


def test_stages_keep_clean_documents_and_odd_rows_do_no_harm(spark):
    draw = random.Random(8)
    clean = [(i, " ".join(draw.choice(["calm", "river", "stone", "light", "under", "the", "old"]) + draw.choice(["", "s"])
                          for _ in range(80)) + ".", f"s{i % 3}") for i in range(90)]
    junk = [(100 + i, " ".join(draw.choice(["WIN", "cash", "$$$"]) + "!!" for _ in range(60)), "s1") for i in range(60)]
    rows = clean + junk + [(300 + i, clean[0][1], "s0") for i in range(20)] + [(400, None, None), clean[1], clean[1]]
    folder = fresh_dir(spark, "pipeline_test")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"size": F.lit("clash"), "kept": F.lit(1), "component_id": F.lit("clash"), "row": F.lit(2)})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 100)) for r in clean + junk], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    left = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = fresh_dir(spark, "pipeline_test")
        stage(spark, left, folder).write.parquet(path)
        left = spark.read.parquet(path)
        assert left.columns == docs.columns
        assert {r["size"] for r in left.select("size").distinct().collect()} == {"clash"}
        ids.append([r.doc_id for r in left.collect()])
    good, exact, near, mixed = ids
    assert not set(good) & set(range(100, 160)) and set(range(90)) <= set(good)
    assert len(exact) == len(set(exact)) and 319 in exact and 0 not in exact and 1 in exact
    assert set(near) <= set(exact) and len(near) == len(set(near))
    assert set(mixed) <= set(near) and max(map(mixed.count, mixed)) <= 2
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("bin").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048
