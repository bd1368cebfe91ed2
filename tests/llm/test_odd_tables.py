"""Corpus operators on tables with clashing column names, on very long runs of marks, and without ids."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from promptlake.llm.mixing import mix_sources
from promptlake.llm.repeated_passages import remove_repeated_passages, split_sentences
from promptlake.llm.sharding import shuffle_into_shards

NAMES = ["start", "_start", "draw", "_draw", "bucket", "place", "rows", "key", "words", "_size", "base", "last", "goal",
         "_target", "source_words", "_source_size", "docs", "row", "cuts"]


@pytest.mark.parametrize("apply", [
    lambda df: shuffle_into_shards(df, "id", F.lit(10), 3),
    lambda df: mix_sources(df, "id", "source", F.lit(10), weights=(2, 1), share=1.2, cap=2),
    lambda df: remove_repeated_passages(df, "id", "text"),
], ids=["sharding", "mixing", "passages"])
def test_clashing_columns_come_back_unchanged(spark, apply):
    df = spark.range(30).select("id", F.concat(F.lit("s"), F.col("id") % 2).alias("source"), F.lit("one. two.").alias("text"),
                                *[F.concat(F.lit(name), F.col("id")).alias(name) for name in NAMES])
    result = apply(df).select(*df.columns)
    assert sorted(result.collect()) == sorted(df.collect())


@pytest.mark.parametrize("text", ["." * 1_000_000, ".)" * 300_000, "a!" * 300_000, "." + ")" * 500_000, "?\n" * 200_000])
def test_runs_of_marks_take_time_in_proportion(text):
    started = time.monotonic()
    assert "".join(split_sentences(text)) == text
    assert time.monotonic() - started < 10


def test_one_of_the_rows_without_id_keeps_a_shared_passage(spark):
    passage = " ".join(f"word{i}" for i in range(25)) + ". "
    rows = [(None, f"Text {n} begins here. {passage}It ends {n}.") for n in range(4)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    assert sorted(r.removed_sentences for r in found) == [0, 1, 1, 1]
    assert sum(passage in r.text for r in found) == 1
