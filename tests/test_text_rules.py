"""Text, tag and input-text rules on hand-made rows, including null and odd white space."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from promptlake.functions import text as tx
from promptlake.functions.timestamps import parse_iso_utc
from promptlake.operators.inputs import embedding_inputs

# (input, characters, words, cleaned, very short, all caps, informal)
TEXT_CASES = [
    (None, 0, 0, "", True, False, False),
    (" \t\n", 3, 0, "", True, False, False),
    ("\ta b\u001fc\n", 7, 3, "a b c", True, False, False),
    ("a b  c d", 8, 4, "a b c d", True, False, False),
    ("a b c d e", 9, 5, "a b c d e", False, False, False),
    ("ABCDEFGhij", 10, 1, "ABCDEFGhij", True, False, False),
    ("ABCDEFGHij", 10, 1, "ABCDEFGHij", True, True, False),
    ("123 !!!", 7, 2, "123 !!!", True, False, False),
    ("ÉTÉ 2024", 8, 2, "ÉTÉ 2024", True, True, False),
    ("LOL!", 4, 1, "LOL!", True, True, True),
    ("I'm swim éim im_x", 17, 4, "I'm swim éim im_x", True, False, False),
    ("im-port", 7, 1, "im-port", True, False, True),
    ("a　b c d", 7, 4, "a b c d", True, False, False),
]


def test_text_rules(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(TEXT_CASES)], "i int, t string")
    got = df.select(
        "i", tx.char_count("t"), tx.word_count("t"), tx.clean_text("t"),
        tx.flag_very_short("t"), tx.flag_all_caps("t"), tx.flag_informal("t"),
    ).orderBy("i").collect()
    for row, case in zip(got, TEXT_CASES):
        assert tuple(row[1:]) == case[1:], (case[0], tuple(row[1:]))


@pytest.mark.parametrize("tags, length, formatted", [
    (None, 0, ""),
    ([], 0, ""),
    (["a", "a"], 2, "a, a"),
    ([" ", None, "a  b", "c", "d", "e", "f"], 7, "a b, c, d, e"),
])
def test_tag_rules(spark, tags, length, formatted):
    df = spark.createDataFrame([(tags,)], "tags array<string>")
    row = df.select(tx.list_length("tags"), tx.format_tags("tags")).first()
    assert tuple(row) == (length, formatted)


def test_input_texts(spark):
    rows = [
        ("1", " Fix  it", "coding", "sql", ["a", "b"], "Tune\n{{query}}"),
        ("2", " ", "legal", None, [], "Help"),
        ("3", None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "id string, title string, category string, subcategory string, "
                                     "tags array<string>, content string")
    got = {r.id: (r.text_config_a, r.text_config_b) for r in embedding_inputs(df).collect()}
    assert got["1"] == ("Tune {{query}}",
                        "Title: Fix it\nCategory: coding\nSubcategory: sql\nTags: a, b\nContent: Tune {{query}}")
    assert got["2"] == ("Help", "Category: legal\nContent: Help")
    assert got["3"] == ("", "")


def test_cleaning_is_idempotent_and_keeps_word_count(spark):
    texts = [c[0] for c in TEXT_CASES] + ["x y\u0085z  "]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("c", tx.clean_text("t"))
    rows = df.select(tx.clean_text("c").alias("cc"), "c", tx.word_count("t").alias("w"),
                     tx.word_count("c").alias("wc")).collect()
    for r in rows:
        assert r.cc == r.c and r.w == r.wc


def test_placeholders_found_in_order_once(spark):
    df = spark.createDataFrame([("{{a}} {{ b }} {{a}} {c} {{ }} {{NAME}}",), (None,)], "t string")
    got = [r[0] for r in df.select(tx.extract_placeholders("t")).collect()]
    assert got == [["a", "b", "NAME"], []]


@pytest.mark.parametrize("text, ok", [
    ("2025-08-26T23:43:41Z", True),
    ("2025-08-26T23:43:41.123Z", True),
    ("2025-08-26T23:43:41.123456+00:00", True),
    ("2025-08-26T23:43:41.1234567Z", False),
    ("2025-08-26 23:43:41", False),
    ("26/08/2025", False),
    ("2025-02-30T00:00:00Z", False),
    ("2025-08-26T23:43:60Z", False),
    ("2025-08-26T23:43:41+01:00", False),
    ("", False),
    (None, False),
])
def test_iso_timestamps(spark, text, ok):
    row = spark.createDataFrame([(text,)], "t string").select(parse_iso_utc("t").alias("ts")).first()
    assert (row.ts is not None) == ok


def test_iso_fraction_is_kept(spark):
    row = spark.createDataFrame([("2024-01-01T00:00:01.5Z",)], "t string").select(
        F.unix_micros(parse_iso_utc("t")).alias("us")).first()
    assert row.us == 1704067201500000
