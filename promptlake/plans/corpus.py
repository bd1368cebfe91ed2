"""Jobs over the raw corpus: profile, revisions, validation, inputs and export ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.operators import profile as pf
from promptlake.operators import validation as vd
from promptlake.plans import sql_parts as sp
from promptlake.operators import inputs as ip
from promptlake.operators.daily_profile import merge_summaries, store_summaries
from promptlake.operators.revisions import latest_revisions, merge_revisions
from promptlake.operators.tags import tag_associations as find_associations
from promptlake.operators.templates import template_families as find_families
from promptlake.plans.tables import inputs, latest_prompts, prompts
from promptlake.runtime import fresh_dir, materialize, read_table, write_and_read
from promptlake.sources.corpus import METADATA_FIELDS, PROMPT_COLUMNS, PROMPT_FIELDS, SEMANTIC_FIELDS
from promptlake.sources.corpus import select_by_role as select_role
from promptlake.sources.exports import parse_export_lines
from promptlake.sources.metadata_csv import read_metadata_csv, write_metadata_csv


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and each column's position, name and type."""
    return pf.table_overview(prompts(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column, most first."""
    return pf.null_counts(prompts(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of language, difficulty and has_placeholders."""
    return pf.value_counts(prompts(spark, tables_dir))


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent categories and subcategories."""
    return pf.top_values(prompts(spark, tables_dir))


def text_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length summary of titles and contents."""
    return pf.text_length_stats(prompts(spark, tables_dir))


def list_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of placeholder and tag counts."""
    return pf.list_length_stats(prompts(spark, tables_dir))


def prompt_text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record lengths, list sizes and title styles."""
    return pf.text_features(prompts(spark, tables_dir))


def flag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records with a very short, all-caps or informal title."""
    return pf.flag_rates(prompts(spark, tables_dir))


def top_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 most frequent declared placeholder names."""
    return pf.top_placeholders(prompts(spark, tables_dir))


def top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent tags, all tags of a record counted."""
    return pf.top_tags(prompts(spark, tables_dir))


def tag_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tags go together in the latest records, and how strongly."""
    return find_associations(latest_prompts(spark, tables_dir).select("tags"))


def template_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The template family of every latest record, and what fills its slots."""
    return find_families(latest_prompts(spark, tables_dir).select("id", "content"))


def profile_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of every column, merged from one stored summary per publication day."""
    path = fresh_dir(spark, "daily_profile")
    store_summaries(prompts(spark, tables_dir), path)
    return merge_summaries(spark.read.parquet(path))


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three records in id order."""
    return pf.head_rows(prompts(spark, tables_dir), 3)


def shortest_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five latest records with the fewest content words."""
    return pf.shortest_texts(latest_prompts(spark, tables_dir))


def longest_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five latest records with the most content words."""
    return pf.longest_texts(latest_prompts(spark, tables_dir))


def filter_templated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five latest records in id order that declare placeholders."""
    return pf.filter_templated(latest_prompts(spark, tables_dir))


def rows_at_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both input texts at fixed positions of the id order."""
    return pf.rows_at_positions(inputs(spark, tables_dir))


def select_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id and the semantic fields of every raw record: those the input texts are built from."""
    return select_role(prompts(spark, tables_dir), "semantic")


def build_ranking_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking and filtering fields of every latest record, written as a table keyed by id."""
    table = select_role(latest_prompts(spark, tables_dir), "metadata")
    return write_and_read(table.repartitionByRange("id").sortWithinPartitions("id"),
                          fresh_dir(spark, "ranking_fields"))


def latest_prompt_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per prompt id: its latest revision and how many rows the id had."""
    latest = latest_revisions(prompts(spark, tables_dir), with_row_count=True)
    return latest.select("id", "version", "likes", "views", "created_at", "title", "content", "category",
                         "subcategory", "tags", "placeholders", "has_placeholders", "n_rows")


def extract_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder names written in each latest record's content."""
    return vd.extract_placeholders(latest_prompts(spark, tables_dir))


def placeholder_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest records whose declared placeholders disagree with their content."""
    return vd.placeholder_consistency(latest_prompts(spark, tables_dir))


def parse_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication timestamps of the latest records, flagged when not ISO 8601 UTC."""
    return vd.parse_created_at(latest_prompts(spark, tables_dir))


def validate_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per dictionary rule over all raw records."""
    return vd.validate_corpus(prompts(spark, tables_dir))


def quarantine_invalid_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split latest records into a clean table and a quarantine listing broken rules."""
    checked = materialize(vd.failed_rules(latest_prompts(spark, tables_dir)))
    out = fresh_dir(spark, "quarantine_invalid_prompts")
    keep = [*PROMPT_COLUMNS]
    write_and_read(checked.where("valid").select(*keep).sortWithinPartitions("id"), f"{out}/clean")
    write_and_read(checked.where("not valid").select(*keep, "failed_rules").sortWithinPartitions("id"),
                   f"{out}/quarantine")
    return checked.select("id", "valid", "failed_rules")


def repair_invalid_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest records with their repairable values repaired, split into a clean table and a quarantine."""
    checked = materialize(vd.failed_rules(vd.repair_records(latest_prompts(spark, tables_dir))))
    out = fresh_dir(spark, "repaired_prompts")
    write_and_read(checked.where("valid").select(*PROMPT_COLUMNS).sortWithinPartitions("id"), f"{out}/clean")
    write_and_read(checked.where("not valid").select(*PROMPT_COLUMNS, "failed_rules").sortWithinPartitions("id"),
                   f"{out}/quarantine")
    return checked.select("id", *vd.REPAIRED_COLUMNS, "repaired", "failed_rules")


def build_embedding_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both input texts per latest record, written as the metadata table keyed by id."""
    table = inputs(spark, tables_dir).repartitionByRange("id").sortWithinPartitions("id")
    return write_and_read(table, fresh_dir(spark, "embedding_inputs"))


def config_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the two input configurations."""
    return ip.config_length_stats(inputs(spark, tables_dir))


def metadata_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the embedding inputs as headed CSV and read them back unchanged."""
    path = fresh_dir(spark, "metadata_csv")
    write_metadata_csv(inputs(spark, tables_dir), path)
    return read_metadata_csv(spark, path)


def _export_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_export_lines(read_table(spark, tables_dir, "prompt_exports"))


def ingest_prompt_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records from the export lines; unreadable lines are written to a quarantine."""
    records, quarantine = _export_records(spark, tables_dir)
    out = fresh_dir(spark, "ingest_prompt_exports")
    write_and_read(quarantine, f"{out}/quarantine")
    return write_and_read(records, f"{out}/records")


def merge_exports_into_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus upserted with the export records: each id's latest revision."""
    records, _ = _export_records(spark, tables_dir)
    merged = merge_revisions(prompts(spark, tables_dir), records.select(*PROMPT_COLUMNS))
    return write_and_read(merged.repartitionByRange("id").sortWithinPartitions("id"),
                          fresh_dir(spark, "merged_corpus"))


def profile_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profile as one long report of (section, item, measure, value) rows.

    Each section scans only the columns it measures.  The latest revisions,
    which take a shuffle of the corpus to find, are written once with the
    columns that the examples come from.
    """
    raw = prompts(spark, tables_dir)
    latest = write_and_read(
        latest_revisions(raw).select("id", "title", "content", "category", "subcategory", "has_placeholders",
                                     "placeholders"),
        fresh_dir(spark, "profile_examples"))

    def long(df: DataFrame, section: str, item: str | None, measures: list[str]) -> DataFrame:
        item_col = F.col(item).cast("string") if item else F.lit("")
        arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("string").alias("value"))
                        for m in measures])
        return df.select(F.lit(section).alias("section"), item_col.alias("item"), F.inline(arr))

    sections = [
        long(pf.table_overview(raw), "overview", "column_name", ["position", "data_type", "n_rows", "n_columns"]),
        long(pf.null_counts(raw), "missing", "column_name", ["order_no", "missing"]),
        long(pf.value_counts(raw).withColumn("item", F.concat_ws("=", "column_name", "value")),
             "distribution", "item", ["count"]),
        long(pf.top_values(raw).withColumn("item", F.concat_ws("=", "column_name", "value")),
             "top_values", "item", ["rank", "count"]),
        long(pf.text_length_stats(raw).withColumnRenamed("measure", "measure_name"), "text_lengths",
             "measure_name", ["count", "mean", "std", "min", "max", "p25", "p50", "p75", "p90", "p95", "p99"]),
        long(pf.flag_rates(raw), "title_flags", "flag", ["flagged", "total", "pct"]),
        long(pf.list_length_stats(raw).withColumnRenamed("measure", "measure_name"), "list_lengths",
             "measure_name", ["count", "mean", "std", "min", "max", "p25", "p50", "p75"]),
        long(pf.top_placeholders(raw), "top_placeholders", "placeholder", ["rank", "count"]),
        long(pf.top_tags(raw), "top_tags", "tag", ["rank", "count"]),
        long(pf.shortest_texts(latest), "shortest_texts", "id", ["rank", "content_len_words"]),
        long(pf.longest_texts(latest), "longest_texts", "id", ["rank", "content_len_words"]),
        long(pf.filter_templated(latest), "templated_examples", "id", ["rank", "title"]),
    ]
    report = sections[0]
    for s in sections[1:]:
        report = report.unionByName(s)
    return report


# Reference SQL (DuckDB, tables registered as views under their names) restating each job's result.

TABLE_OVERVIEW_SQL = """
SELECT ordinal_position::BIGINT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean'
                      WHEN 'VARCHAR[]' THEN 'array<string>' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM prompts)::BIGINT AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'prompts')::BIGINT AS n_columns
FROM information_schema.columns WHERE table_name = 'prompts'
"""

NULL_COUNTS_SQL = """
WITH m AS (
  UNPIVOT (SELECT """ + ", ".join(
    f"count(*) - count({c}) AS {c}" for c in PROMPT_COLUMNS) + """ FROM prompts)
  ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT row_number() OVER (ORDER BY missing DESC, column_name)::BIGINT AS order_no, column_name,
       missing::BIGINT AS missing
FROM m
"""

VALUE_COUNTS_SQL = """
SELECT 'language' AS column_name, language AS value, count(*)::BIGINT AS count FROM prompts
WHERE language IS NOT NULL GROUP BY language
UNION ALL
SELECT 'difficulty', difficulty, count(*) FROM prompts WHERE difficulty IS NOT NULL GROUP BY difficulty
UNION ALL
SELECT 'has_placeholders', CASE WHEN has_placeholders THEN 'true' ELSE 'false' END, count(*) FROM prompts
WHERE has_placeholders IS NOT NULL GROUP BY has_placeholders
"""

TOP_VALUES_SQL = """
WITH c AS (
  SELECT 'category' AS column_name, category AS value, count(*) AS count FROM prompts
  WHERE category IS NOT NULL GROUP BY category
  UNION ALL
  SELECT 'subcategory', subcategory, count(*) FROM prompts WHERE subcategory IS NOT NULL GROUP BY subcategory),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM c)
SELECT column_name, rank::BIGINT AS rank, value, count::BIGINT AS count FROM r WHERE rank <= 20
"""


def _summary_sql(measures: dict, percentiles: list) -> str:
    parts = []
    for name, expr in measures.items():
        pct = ", ".join(f"quantile_cont(v, {p})::DOUBLE AS p{round(p * 100)}" for p in percentiles)
        parts.append(
            f"SELECT '{name}' AS measure, count(v)::BIGINT AS count, avg(v)::DOUBLE AS mean, "
            f"stddev_samp(v)::DOUBLE AS std, min(v)::BIGINT AS min, max(v)::BIGINT AS max, {pct} "
            f"FROM (SELECT ({expr})::BIGINT AS v FROM prompts)")
    return "\nUNION ALL\n".join(parts)


TEXT_LENGTH_STATS_SQL = _summary_sql({
    "title_len_chars": "length(coalesce(title, ''))",
    "content_len_chars": "length(coalesce(content, ''))",
    "title_len_words": sp.words("title"),
    "content_len_words": sp.words("content"),
}, pf.LENGTH_PERCENTILES)

LIST_LENGTH_STATS_SQL = _summary_sql({
    "n_placeholders": "coalesce(len(placeholders), 0)",
    "n_tags": "coalesce(len(tags), 0)",
}, pf.LIST_PERCENTILES)

_LETTERS = "len(regexp_extract_all(coalesce(title, ''), '\\pL'))"
_UPPER = "len(regexp_extract_all(coalesce(title, ''), '\\p{Lu}'))"
_INFORMAL = ("regexp_matches(lower(coalesce(title, '')), "
             "'(^|[^\\pL\\pN_])(idk|wats|pls|wut|im|cuz|tho|gimme|abt|lol)($|[^\\pL\\pN_])')")
_FLAGS = f"""
  {sp.words('title')} <= 4 AS title_very_short,
  coalesce({_LETTERS} > 0 AND {_UPPER}::DOUBLE / {_LETTERS} > 0.7, false) AS title_all_caps_style,
  {_INFORMAL} AS title_informal_style"""

PROMPT_TEXT_FEATURES_SQL = f"""
SELECT id, length(coalesce(title, ''))::BIGINT AS title_len_chars,
       length(coalesce(content, ''))::BIGINT AS content_len_chars,
       {sp.words('title')}::BIGINT AS title_len_words, {sp.words('content')}::BIGINT AS content_len_words,
       coalesce(len(placeholders), 0)::BIGINT AS n_placeholders, coalesce(len(tags), 0)::BIGINT AS n_tags,
       {_FLAGS}
FROM prompts
"""

FLAG_RATES_SQL = f"""
WITH f AS (SELECT {_FLAGS} FROM prompts),
a AS (SELECT count(*) AS total, count_if(title_very_short) AS s, count_if(title_all_caps_style) AS c,
             count_if(title_informal_style) AS i FROM f)
SELECT flag, flagged::BIGINT AS flagged, total::BIGINT AS total,
       round_even(flagged::DOUBLE / total * 100 * 100, 0) / 100 AS pct
FROM (SELECT 'title_very_short' AS flag, s AS flagged, total FROM a
      UNION ALL SELECT 'title_all_caps_style', c, total FROM a
      UNION ALL SELECT 'title_informal_style', i, total FROM a)
"""


def _top_list_sql(column: str, n: int, name: str) -> str:
    return f"""
WITH e AS (SELECT unnest({column}) AS v FROM prompts),
c AS (SELECT v, count(*) AS count FROM e WHERE v IS NOT NULL GROUP BY v)
SELECT row_number() OVER (ORDER BY count DESC, v)::BIGINT AS rank, v AS {name}, count::BIGINT AS count
FROM c ORDER BY count DESC, v LIMIT {n}
"""


TOP_PLACEHOLDERS_SQL = _top_list_sql("placeholders", 30, "placeholder")
TOP_TAGS_SQL = _top_list_sql("tags", 50, "tag")

HEAD_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY id, version DESC NULLS LAST, likes DESC NULLS LAST, content DESC NULLS LAST,
        """ + ", ".join(f"{c} NULLS FIRST" for c in PROMPT_COLUMNS if c not in ("id", "version", "likes", "content")) + """
        ) - 1)::BIGINT AS position,
       id, version, title, content, category, subcategory, tags, language
FROM prompts
ORDER BY position LIMIT 3
"""

SHORTEST_TEXTS_SQL = f"""
WITH {sp.LATEST},
w AS (SELECT *, {sp.words('content')}::BIGINT AS content_len_words FROM latest)
SELECT row_number() OVER (ORDER BY content_len_words, id)::BIGINT AS rank, id, content_len_words, title, content,
       category, subcategory
FROM w ORDER BY content_len_words, id LIMIT 5
"""

LONGEST_TEXTS_SQL = f"""
WITH {sp.LATEST},
w AS (SELECT *, {sp.words('content')}::BIGINT AS content_len_words FROM latest)
SELECT row_number() OVER (ORDER BY content_len_words DESC, id)::BIGINT AS rank, id, content_len_words, title,
       substring(content, 1, 1200) AS content_preview, category, subcategory
FROM w ORDER BY content_len_words DESC, id LIMIT 5
"""

FILTER_TEMPLATED_SQL = f"""
WITH {sp.LATEST}
SELECT row_number() OVER (ORDER BY id)::BIGINT AS rank, id, title, placeholders,
       substring(content, 1, 1000) AS content_preview
FROM latest WHERE has_placeholders ORDER BY id LIMIT 5
"""

ROWS_AT_POSITIONS_SQL = f"""
WITH {sp.LATEST}, {sp.INPUTS},
p AS (SELECT *, (row_number() OVER (ORDER BY id) - 1)::BIGINT AS position FROM inputs)
SELECT position, id, substring(text_config_a, 1, 1000) AS preview_a, substring(text_config_b, 1, 1000) AS preview_b
FROM p WHERE position IN (0, 10, 25, 100, 250, 500)
"""

LATEST_PROMPT_REVISIONS_SQL = f"""
WITH {sp.LATEST_WITH_COUNT}
SELECT id, version, likes, views, created_at, title, content, category, subcategory, tags, placeholders,
       has_placeholders, n_rows::BIGINT AS n_rows
FROM latest
"""

EXTRACT_PLACEHOLDERS_SQL = f"""
WITH {sp.LATEST}
SELECT id, {sp.FOUND_PLACEHOLDERS} AS found, len({sp.FOUND_PLACEHOLDERS})::BIGINT AS n_found FROM latest
"""

PLACEHOLDER_CONSISTENCY_SQL = f"""
WITH {sp.LATEST},
f AS (SELECT id, has_placeholders, {sp.FOUND_PLACEHOLDERS} AS found,
             list_distinct(list_filter(coalesce(placeholders, []), lambda x: x IS NOT NULL)) AS declared
      FROM latest),
c AS (SELECT id, has_placeholders,
             coalesce(has_placeholders <> (len(found) > 0), true) AS flag_mismatch,
             list_sort(list_distinct(list_filter(found, lambda x: NOT list_contains(declared, x)))) AS missing_declared,
             list_sort(list_distinct(list_filter(declared, lambda x: NOT list_contains(found, x)))) AS extra_declared
      FROM f)
SELECT * FROM c WHERE flag_mismatch OR len(missing_declared) > 0 OR len(extra_declared) > 0
"""

_ISO = "'^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\\.([0-9]{1,6}))?(Z|\\+00:00)$'"
_CREATED_TS = (
    f"CASE WHEN regexp_matches(created_at, {_ISO}) AND regexp_extract(created_at, {_ISO}, 6)::INT < 60 THEN "
    f"try(make_timestamp(regexp_extract(created_at, {_ISO}, 1)::BIGINT, regexp_extract(created_at, {_ISO}, 2)::BIGINT, "
    f"regexp_extract(created_at, {_ISO}, 3)::BIGINT, regexp_extract(created_at, {_ISO}, 4)::BIGINT, "
    f"regexp_extract(created_at, {_ISO}, 5)::BIGINT, regexp_extract(created_at, {_ISO}, 6)::DOUBLE "
    f"+ coalesce(('0.' || nullif(regexp_extract(created_at, {_ISO}, 8), ''))::DECIMAL(7,6), 0))) END"
)

PARSE_CREATED_AT_SQL = f"""
WITH {sp.LATEST}
SELECT id, created_at, {_CREATED_TS} AS created_ts, ({_CREATED_TS}) IS NOT NULL AS iso_ok FROM latest
"""

_LABEL = "'^[a-z0-9]+(-[a-z0-9]+)*$'"
_RULES = {
    "id_format": "NOT coalesce(regexp_full_match(id, '^pk_[0-9]{5,}$'), false)",
    "created_at_iso": f"({_CREATED_TS}) IS NULL",
    "category_format": f"NOT coalesce(regexp_full_match(category, {_LABEL}), false)",
    "subcategory_format": f"NOT coalesce(regexp_full_match(subcategory, {_LABEL}), false)",
    "tags_count": "tags IS NULL OR len(tags) < 2 OR len(tags) > 8",
    "tags_lowercase": ("coalesce(len(list_filter(tags, lambda t: t IS NULL OR t <> lower("
                       f"regexp_replace(t, '^[{sp.WS}]+|[{sp.WS}]+$', '', 'g')))) > 0, false)"),
    "placeholders_consistent": "coalesce(has_placeholders <> (coalesce(len(placeholders), 0) > 0), true)",
    "difficulty_value": "coalesce(difficulty NOT IN ('beginner', 'intermediate', 'advanced', 'expert'), true)",
    "language_code": "NOT coalesce(regexp_full_match(language, '^[a-z]{2}$'), false)",
    "counts_nonnegative": " OR ".join(f"coalesce({c} < 0, true)" for c in
                                      ["author_reputation", "version", "fork_count", "likes", "upvotes",
                                       "downvotes", "views", "uses"]),
}

VALIDATE_CORPUS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'id_format' AS rule, count_if({_RULES['id_format']})::BIGINT AS violations FROM prompts",
     "SELECT 'id_unique', (count(*) - count(DISTINCT id))::BIGINT FROM prompts"]
    + [f"SELECT '{k}', count_if({v})::BIGINT FROM prompts" for k, v in _RULES.items() if k != "id_format"])

QUARANTINE_INVALID_PROMPTS_SQL = f"""
WITH {sp.LATEST},
r AS (SELECT id, list_filter([{", ".join(f"CASE WHEN {v} THEN '{k}' END" for k, v in _RULES.items())}],
                             lambda x: x IS NOT NULL) AS failed_rules FROM latest)
SELECT id, len(failed_rules) = 0 AS valid, failed_rules FROM r
"""

BUILD_EMBEDDING_INPUTS_SQL = f"""
WITH {sp.LATEST}, {sp.INPUTS}
SELECT * FROM inputs
"""

CONFIG_LENGTH_STATS_SQL = f"""
WITH {sp.LATEST}, {sp.INPUTS},
t AS (SELECT 'config_a' AS config, text_config_a AS x FROM inputs
      UNION ALL SELECT 'config_b', text_config_b FROM inputs)
SELECT config, count(*)::BIGINT AS n_texts, count_if(x = '')::BIGINT AS n_empty,
       coalesce(sum(length(x)), 0)::BIGINT AS total_chars, avg(length(x))::DOUBLE AS mean_chars,
       avg({sp.words('x')})::DOUBLE AS mean_words, max(length(x))::BIGINT AS max_chars
FROM t GROUP BY config
"""

METADATA_CSV_ROUND_TRIP_SQL = BUILD_EMBEDDING_INPUTS_SQL

_JSON_KINDS = {
    "string": "('VARCHAR')",
    "bigint": "('BIGINT', 'UBIGINT')",
    "boolean": "('BOOLEAN')",
}


def _json_field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "array<string>":
        return (f"CASE WHEN json_type(j, {path}) = 'ARRAY' AND coalesce(list_bool_and(list_transform("
                f"json_extract(j, '$.{name}[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true) "
                f"THEN json_extract_string(j, '$.{name}[*]') END AS {name}")
    cast = {"string": "", "bigint": "::BIGINT", "boolean": "::BOOLEAN"}[kind]
    return f"CASE WHEN json_type(j, {path}) IN {_JSON_KINDS[kind]} THEN (j ->> {path}){cast} END AS {name}"


_EXPORT_RECORDS = """export_lines AS (
  SELECT DISTINCT ON (export_file, line_no) export_file, line_no, line FROM prompt_exports),
parsed AS (SELECT export_file, line_no, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM export_lines),
records AS (
  SELECT export_file, line_no, """ + ", ".join(
    _json_field(n, t.simpleString()) for n, t in PROMPT_FIELDS) + """
  FROM parsed WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR')"""

INGEST_PROMPT_EXPORTS_SQL = f"""
WITH {_EXPORT_RECORDS}
SELECT * FROM records
"""

MERGED = f"""{_EXPORT_RECORDS},
pooled AS (SELECT {", ".join(PROMPT_COLUMNS)} FROM prompts
           UNION ALL SELECT {", ".join(PROMPT_COLUMNS)} FROM records),
{sp.LATEST.replace("FROM prompts)", "FROM pooled)")}"""

MERGE_EXPORTS_INTO_CORPUS_SQL = f"""
WITH {MERGED}
SELECT {", ".join(PROMPT_COLUMNS)} FROM latest
"""

STREAM_INGEST_PROMPT_EXPORTS_SQL = f"""
WITH {MERGED}
SELECT id, version, likes, created_at, title, content, category, subcategory, tags, placeholders, language FROM latest
"""

BUILD_RANKING_FIELDS_SQL = f"""
WITH {sp.LATEST}
SELECT id, {", ".join(METADATA_FIELDS)} FROM latest
"""

SELECT_BY_ROLE_SQL = f"""
SELECT id, {", ".join(SEMANTIC_FIELDS)} FROM prompts
"""
