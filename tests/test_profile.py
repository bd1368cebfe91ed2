"""Profile aggregations on small hand-made tables with ties, nulls and repeats."""

from __future__ import annotations

from promptlake.operators import profile as pf
from promptlake.operators.revisions import latest_revisions, merge_revisions
from promptlake.sources.corpus import PROMPT_SCHEMA


def _prompts(spark, rows):
    """Prompt records with only the given fields set."""
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in PROMPT_SCHEMA.fields))
    return spark.createDataFrame(full, PROMPT_SCHEMA)


def test_missing_and_distribution(spark):
    df = _prompts(spark, [{"id": "1", "language": "a"}, {"id": "2", "language": "a"},
                          {"id": "3", "language": ""}, {"id": "4"}])
    missing = {r.column_name: r.missing for r in pf.null_counts(df).collect()}
    assert missing["language"] == 1 and missing["id"] == 0 and len(missing) == 20
    counts = {(r.column_name, r.value): r["count"] for r in pf.value_counts(df, ["language"]).collect()}
    assert counts == {("language", "a"): 2, ("language", ""): 1}


def test_summary_interpolates_like_linear_percentiles(spark):
    df = _prompts(spark, [{"id": str(i), "placeholders": ["x"] * i} for i in (1, 2, 3, 4)])
    row = [r for r in pf.list_length_stats(df).collect() if r.measure == "n_placeholders"][0]
    assert (row["count"], row.mean, round(row.std, 6), row.p25, row.p50, row.p75) == (4, 2.5, 1.290994, 1.75, 2.5, 3.25)


def test_flag_rate_rounds_half_to_even(spark):
    rows = [{"id": str(i), "title": "LOL" if i == 0 else "a plain and rather long title"} for i in range(800)]
    got = {r.flag: r.pct for r in pf.flag_rates(_prompts(spark, rows)).collect()}
    assert got["title_all_caps_style"] == 0.12


def test_top_elements_break_ties_by_value(spark):
    df = _prompts(spark, [{"id": "1", "tags": ["b", "b"]}, {"id": "2", "tags": ["a", "c"]},
                          {"id": "3", "tags": ["a", None]}, {"id": "4"}])
    got = [(r.rank, r.tag, r["count"]) for r in pf.top_tags(df, 2).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_positions_past_the_end_give_no_row(spark):
    rows = [("pk_%05d" % i, "a", "b") for i in range(12)]
    df = spark.createDataFrame(rows, "id string, text_config_a string, text_config_b string")
    got = [(r.position, r.id) for r in pf.rows_at_positions(df).orderBy("position").collect()]
    assert got == [(0, "pk_00000"), (10, "pk_00010")]


def test_latest_revision_rules(spark):
    df = _prompts(spark, [
        {"id": "a", "version": 1, "likes": 5, "content": "old"},
        {"id": "a", "version": 2, "likes": 1, "content": "new"},
        {"id": "a", "version": None, "likes": 99, "content": "none"},
        {"id": "b", "version": 3, "likes": 2, "content": "x"},
        {"id": "b", "version": 3, "likes": 2, "content": "y"},
        {"id": "b", "version": 3, "likes": 2, "content": "y"},
        {"id": "B", "version": 1, "likes": None, "content": None},
    ])
    got = {r.id: (r.content, r.n_rows) for r in latest_revisions(df, with_row_count=True).collect()}
    assert got == {"a": ("new", 3), "b": ("y", 3), "B": (None, 1)}


def test_merge_is_idempotent_and_order_free(spark):
    base = _prompts(spark, [{"id": "a", "version": 1, "likes": 5}, {"id": "b", "version": 2, "likes": 1}])
    new = _prompts(spark, [{"id": "a", "version": 1, "likes": 6}, {"id": "b", "version": 1, "likes": 9},
                           {"id": "c", "version": 1}])
    once = sorted(merge_revisions(base, new).collect())
    assert sorted(merge_revisions(new, base).collect()) == once
    assert sorted(merge_revisions(merge_revisions(base, new), new).collect()) == once
    assert {(r.id, r.likes) for r in once} == {("a", 6), ("b", 1), ("c", None)}


def test_profile_report_agrees_with_its_parts(spark, tables):
    from promptlake.plans import corpus

    report = corpus.profile_corpus(spark, tables)
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert {"overview", "missing", "distribution", "top_values", "text_lengths", "title_flags", "list_lengths",
            "top_placeholders", "top_tags", "shortest_texts", "longest_texts", "templated_examples"} == sections
    flags = {r.item: float(r.value) for r in report.where("section = 'title_flags' AND measure = 'pct'").collect()}
    assert flags == {r.flag: r.pct for r in corpus.flag_rates(spark, tables).collect()}
    tags = {r.item: int(r.value) for r in report.where("section = 'top_tags' AND measure = 'count'").collect()}
    assert tags == {r.tag: r["count"] for r in corpus.top_tags(spark, tables).collect()}
    p50 = {r.item: float(r.value) for r in report.where("section = 'text_lengths' AND measure = 'p50'").collect()}
    assert p50 == {r.measure: r.p50 for r in corpus.text_length_stats(spark, tables).collect()}
