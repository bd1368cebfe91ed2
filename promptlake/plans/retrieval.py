"""Search and evaluation jobs over the collections and the judged evaluation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.functions import text as tx
from promptlake.functions.hashing import HASH_MODEL
from promptlake.operators import compressed as cp
from promptlake.operators import evaluation as ev
from promptlake.operators import ivf
from promptlake.operators import search as sr
from promptlake.operators import word_search as ws
from promptlake.operators.frames import ranked_top_per_group
from promptlake.operators.inputs import inputs_long
from promptlake.plans import sql_parts as sp
from promptlake.plans.tables import (
    STORED_MODEL, collection_vectors, collections, eval_query_vectors, hashed_eval_queries,
    hashing_collection_vectors, inputs, latest_prompts)
from promptlake.runtime import fresh_dir, materialize, read_table, write_and_read

TOP_K = 10
# Probe counts whose recall is measured, besides probing every cell.
RECALL_PROBES = (1, 2, 4, 8)
# Cells in which a record looks for related records at least; with more cells the default share of them is larger.
RELATED_PROBES = 16
# Fields of the latest record that split a search by language and difficulty.
SPLIT_FIELDS = ["language", "difficulty"]


def _queries(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return eval_query_vectors(spark, tables_dir).withColumn("k", F.lit(k))


def cosine_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 records per evaluation query vector in the collection of its configuration."""
    records = materialize(collection_vectors(spark, tables_dir).select("config", "id", "embedding"))
    return sr.search_top_k(records, _queries(spark, tables_dir))


def word_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 records per configuration that match the words of each evaluation query best."""
    postings, words = ws.build_word_index(inputs_long(inputs(spark, tables_dir)), fresh_dir(spark, "word_index"))
    queries = read_table(spark, tables_dir, "eval_queries").select("query_id", F.col("query_text").alias("text"))
    return ws.search_words(postings, words, queries, TOP_K)


def compressed_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 per evaluation query vector, found through 48-byte codes and settled by exact cosine."""
    root = fresh_dir(spark, "vector_codes")
    records = materialize(collection_vectors(spark, tables_dir).select("config", "id", "embedding"))
    codebooks = write_and_read(cp.learn_codebooks(records), f"{root}/codebooks")
    codes = write_and_read(cp.encode_vectors(records, codebooks), f"{root}/codes", partition_by=["config"])
    return cp.search_codes(codes, codebooks, records, eval_query_vectors(spark, tables_dir), TOP_K)


def _filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "eval_queries")
    return q.select("query_id", tx.normalize_label("filter_category").alias("filter_category"),
                    tx.normalize_label("filter_tag").alias("filter_tag"))


def filtered_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 per evaluation query among the records that meet its metadata filters."""
    queries = _queries(spark, tables_dir).join(_filters(spark, tables_dir), "query_id")
    records = materialize(collection_vectors(spark, tables_dir))
    return sr.search_filtered(records, queries)


def search_by_language_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 per evaluation query within every language and difficulty its collection holds.

    Both fields come from the latest prompt records, since the collections do
    not store them.  Each pair of values is a group of its own to the search,
    so records of other pairs are never scored.
    """
    fields = latest_prompts(spark, tables_dir).select(
        "id", *[tx.normalize_label(c).alias(c) for c in SPLIT_FIELDS]).where(
        " and ".join(f"{c} <> ''" for c in SPLIT_FIELDS))
    records = materialize(collection_vectors(spark, tables_dir).select("config", "id", "embedding").join(fields, "id"))
    groups = records.select("config", *SPLIT_FIELDS).distinct()
    queries = _queries(spark, tables_dir).join(groups, "config")
    return sr.search_top_k(records, queries, group_cols=["config", *SPLIT_FIELDS]).select(
        "config", "query_id", *SPLIT_FIELDS, "rank", "id", "score")


def related_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most similar other records of every collection record, written by config and id.

    Records look for their neighbours in the cells nearest to them.  Those
    whose cells hold too few others search the whole collection instead.
    """
    out = fresh_dir(spark, "related_prompts")
    records, centroids = _index(spark, tables_dir, f"{out}/index")
    probes = {g: max(min(n, RELATED_PROBES), ivf.default_probes(n)) for g, n in _cells(centroids).items()}
    # One more than wanted, since a record usually finds itself.
    queries = records.select("config", F.col("id").alias("query_id"), "embedding", F.lit(TOP_K + 1).alias("k"))
    near = materialize(ivf.search_probed_cells(records, centroids, queries, probes))
    full = near.groupBy("config", "query_id").count().where(F.col("count") > TOP_K).select("config", "query_id")
    short = materialize(queries.join(full, ["config", "query_id"], "left_anti"))
    hits = near.join(full, ["config", "query_id"], "left_semi").unionByName(sr.search_top_k(records, short))
    others = ranked_top_per_group(hits.where(F.col("id") != F.col("query_id")).drop("rank"), ["config", "query_id"],
                                  [F.desc("score"), F.asc("id")], TOP_K)
    lists = others.select("config", F.col("query_id").alias("id"), "rank", F.col("id").alias("related_id"), "score")
    return write_and_read(lists.repartitionByRange("config", "id").sortWithinPartitions("config", "id", "rank"),
                          f"{out}/lists")


def metadata_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every config_a record meeting each filtered evaluation query's filters, unranked."""
    records = sr.filter_columns(collection_vectors(spark, tables_dir).where(F.col("config") == "config_a"))
    return sr.metadata_matches(records, _filters(spark, tables_dir))


def rerank_by_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 10 hits re-ordered with log-scaled engagement added to the score."""
    hits = cosine_top_k(spark, tables_dir)
    members = collection_vectors(spark, tables_dir).select("config", "id")
    return sr.rerank_by_engagement(hits, latest_prompts(spark, tables_dir), members)


def search_results_with_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 10 hits with the record fields a results page shows."""
    return sr.hits_with_records(cosine_top_k(spark, tables_dir), collections(spark, tables_dir))


def compare_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the config_a and config_b top 10 per query."""
    return sr.compare_rankings(cosine_top_k(spark, tables_dir))


def _index(spark: SparkSession, tables_dir: str, out: str | None = None):
    """Build the cell index; with `out`, write the centroids and the records laid out by cell.

    The written records keep each record's own vector next to its cell, so a
    search of the written index scores exactly what exact search scores.
    """
    records, centroids = ivf.build_ivf(collection_vectors(spark, tables_dir).select("config", "id", "embedding"))
    if out is not None:
        centroids = write_and_read(centroids, f"{out}/centroids")
        laid_out = (materialize(_scored_records(spark, tables_dir, records))
                    .repartitionByRange("config", "cell", "id").sortWithinPartitions("config", "cell", "id"))
        records = write_and_read(laid_out, f"{out}/records", partition_by=["config"])
    return records, centroids


def build_ivf_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means cells per collection; writes centroids and the records laid out by cell."""
    records, _ = _index(spark, tables_dir, fresh_dir(spark, "ivf_index"))
    return records.select("config", "id", "cell")


def _scored_records(spark: SparkSession, tables_dir: str, records: DataFrame) -> DataFrame:
    """The collection's own vectors with their cells: probing every cell then equals exact search."""
    cells = records.select("config", "id", "cell")
    return collection_vectors(spark, tables_dir).select("config", "id", "embedding").join(cells, ["config", "id"])


def _cells(centroids: DataFrame) -> dict:
    return {r["config"]: r["n"] for r in centroids.groupBy("config").agg(F.count(F.lit(1)).alias("n")).collect()}


def approximate_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 per evaluation query, reading and scoring only the cells nearest each query."""
    records, centroids = _index(spark, tables_dir, fresh_dir(spark, "ivf_index"))
    probes = {g: ivf.default_probes(n) for g, n in _cells(centroids).items()}
    return ivf.search_probed_cells(records, centroids, _queries(spark, tables_dir), probes)


def approximate_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall of the cell-probing top 10 against the exact top 10 for 1, 2, 4, 8 and all probes."""
    records, centroids = _index(spark, tables_dir, fresh_dir(spark, "ivf_index"))
    cells = _cells(centroids)
    queries = _queries(spark, tables_dir)
    exact = materialize(cosine_top_k(spark, tables_dir))
    scored = materialize(_scored_records(spark, tables_dir, records))
    results = None
    per_config = {g: {min(p, n) for p in RECALL_PROBES} | {n} for g, n in cells.items()}
    for p in sorted(set().union(*per_config.values())):
        valid = [g for g, wanted in per_config.items() if p in wanted]
        probes = {g: p for g in valid}
        run = ivf.search_probed_cells(scored, centroids, queries.where(F.col("config").isin(valid)), probes)
        run = run.withColumn("n_probe", F.lit(p).cast("bigint"))
        r = ivf.recall_at_k(run, exact.where(F.col("config").isin(valid)), ["config", "n_probe"])
        results = r if results is None else results.unionByName(r)
    return results.select("config", "n_probe", "recall")


def resolve_judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One grade per judged (query, record), with the judgment count and disagreement."""
    return ev.resolve_judgments(read_table(spark, tables_dir, "relevance_judgments"))


def _metrics(spark: SparkSession, tables_dir: str, hits: DataFrame) -> DataFrame:
    grades = ev.resolve_judgments(read_table(spark, tables_dir, "relevance_judgments"))
    members = collection_vectors(spark, tables_dir).select("config", "id")
    return ev.retrieval_metrics(hits, grades, members)


def retrieval_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, reciprocal rank and nDCG at 10 per configuration and query."""
    return _metrics(spark, tables_dir, cosine_top_k(spark, tables_dir))


def evaluate_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean retrieval metrics and nDCG wins per configuration."""
    return ev.evaluate_configs(retrieval_metrics(spark, tables_dir))


def hash_embed_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashing vectors of the evaluation query texts."""
    return hashed_eval_queries(spark, tables_dir)


def _hashing_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = collection_vectors(spark, tables_dir).select("config", "id")
    docs = hashing_collection_vectors(spark, tables_dir).join(members, ["config", "id"], "left_semi")
    q = hashed_eval_queries(spark, tables_dir).select("query_id", "embedding")
    queries = None
    for cfg in ("config_a", "config_b"):
        part = q.select(F.lit(cfg).alias("config"), "query_id", "embedding", F.lit(TOP_K).alias("k"))
        queries = part if queries is None else queries.unionByName(part)
    return sr.search_top_k(materialize(docs.select("config", "id", "embedding")), queries)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean retrieval metrics of the stored encoder and the hashing encoder, per configuration."""
    stored = _metrics(spark, tables_dir, cosine_top_k(spark, tables_dir)).withColumn("model", F.lit(STORED_MODEL))
    hashed = _metrics(spark, tables_dir, _hashing_hits(spark, tables_dir)).withColumn("model", F.lit(HASH_MODEL))
    means = ev.mean_metrics(stored.unionByName(hashed), ["model", "config"])
    return means.select("model", "config", F.col("n_queries").cast("bigint"), "mean_precision_at_10",
                        "mean_recall_at_10", "mrr", "mean_ndcg_at_10")


# Reference SQL (DuckDB, tables registered as views under their names) restating each job's result.

COSINE_TOP_K_SQL = f"""
WITH {sp.TOP10}
SELECT config, query_id, rank, id, score FROM hits
"""

_FILTERS = f"""f AS (SELECT query_id, {sp.norm_label('filter_category')} AS fc, {sp.norm_label('filter_tag')} AS ft
  FROM eval_queries),
cn AS (SELECT collection, id, embedding, {sp.norm_label('metadata.category')} AS cat,
              list_transform(metadata.tags, lambda t: {sp.norm_label('t')}) AS tags_n FROM coll)"""

FILTERED_SEARCH_SQL = f"""
WITH {sp.COLLECTIONS}, {sp.QUERIES}, {_FILTERS},
s AS (SELECT q.config, q.query_id, c.id, round({sp.cosine('q.embedding', 'c.embedding')}, 6) AS score
      FROM q JOIN f USING (query_id) JOIN cn c ON c.collection = q.config
      WHERE (f.fc IS NULL OR c.cat = f.fc) AND (f.ft IS NULL OR list_contains(c.tags_n, f.ft)))
SELECT config, query_id, rank::BIGINT AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY config, query_id ORDER BY score DESC, id) AS rank FROM s)
WHERE rank <= 10
"""

METADATA_SEARCH_SQL = f"""
WITH {sp.COLLECTIONS}, {_FILTERS}
SELECT f.query_id, c.id FROM f JOIN cn c ON c.collection = 'config_a'
WHERE (f.fc IS NOT NULL OR f.ft IS NOT NULL)
  AND (f.fc IS NULL OR c.cat = f.fc) AND (f.ft IS NULL OR list_contains(c.tags_n, f.ft))
"""

SEARCH_BY_LANGUAGE_DIFFICULTY_SQL = f"""
WITH {sp.COLLECTIONS}, {sp.QUERIES},
f AS (SELECT id, {sp.norm_label('language')} AS language, {sp.norm_label('difficulty')} AS difficulty FROM latest),
s AS (SELECT q.config, q.query_id, f.language, f.difficulty, c.id,
             round({sp.cosine('q.embedding', 'c.embedding')}, 6) AS score
      FROM q JOIN coll c ON c.collection = q.config JOIN f ON f.id = c.id
      WHERE f.language <> '' AND f.difficulty <> '')
SELECT config, query_id, language, difficulty, rank::BIGINT AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY config, query_id, language, difficulty ORDER BY score DESC, id) AS rank
  FROM s) WHERE rank <= 10
"""

WORD_SEARCH_SQL = f"""
WITH {sp.LATEST}, {sp.INPUTS},
d AS (SELECT 'config_a' AS config, id, regexp_extract_all(lower(text_config_a), '[\\pL\\pN]+') AS tok FROM inputs
      UNION ALL SELECT 'config_b', id, regexp_extract_all(lower(text_config_b), '[\\pL\\pN]+') FROM inputs),
size AS (SELECT config, count(*) AS n, avg(len(tok)) AS mean_length FROM d GROUP BY config),
p AS (SELECT config, id, token, count(*) AS tf, any_value(length) AS length
      FROM (SELECT config, id, len(tok) AS length, unnest(tok) AS token FROM d) GROUP BY config, id, token),
w AS (SELECT config, token, count(*) AS df FROM p GROUP BY config, token),
q AS (SELECT DISTINCT query_id, token FROM (
  SELECT query_id, unnest(regexp_extract_all(lower(query_text), '[\\pL\\pN]+')) AS token FROM eval_queries)),
s AS (SELECT config, query_id, id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
             / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
      FROM q JOIN w USING (token) JOIN size USING (config) JOIN p USING (config, token) GROUP BY config, query_id, id)
SELECT config, query_id, rank::BIGINT AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY config, query_id ORDER BY score DESC, id) AS rank FROM s)
WHERE rank <= 10
"""

RERANK_BY_ENGAGEMENT_SQL = f"""
WITH {sp.TOP10},
e AS (SELECT id, greatest(coalesce(likes, 0), 0) AS likes, greatest(coalesce(upvotes, 0), 0) AS upvotes,
             greatest(coalesce(views, 0), 0) AS views, greatest(coalesce(uses, 0), 0) AS uses FROM latest),
m AS (SELECT c.collection AS config, max(likes) AS ml, max(upvotes) AS mu, max(views) AS mv, max(uses) AS mx
      FROM coll c JOIN e USING (id) GROUP BY c.collection),
j AS (SELECT h.*, round(h.score + 0.05 * (
        CASE WHEN m.ml > 0 THEN ln(1 + e.likes) / ln(1 + m.ml) ELSE 0 END
      + CASE WHEN m.mu > 0 THEN ln(1 + e.upvotes) / ln(1 + m.mu) ELSE 0 END
      + CASE WHEN m.mv > 0 THEN ln(1 + e.views) / ln(1 + m.mv) ELSE 0 END
      + CASE WHEN m.mx > 0 THEN ln(1 + e.uses) / ln(1 + m.mx) ELSE 0 END), 6) AS final_score
      FROM hits h JOIN e USING (id) JOIN m USING (config))
SELECT config, query_id, row_number() OVER (PARTITION BY config, query_id ORDER BY final_score DESC, id)::BIGINT
       AS rank, id, score, final_score FROM j
"""

SEARCH_RESULTS_WITH_RECORDS_SQL = f"""
WITH {sp.TOP10}
SELECT h.config, h.query_id, h.rank, h.id, h.score, c.metadata.title AS title, c.metadata.category AS category,
       c.metadata.subcategory AS subcategory, c.metadata.tags AS tags, substring(c.document, 1, 300) AS preview
FROM hits h JOIN coll c ON c.collection = h.config AND c.id = h.id
"""

COMPARE_CONFIGS_SQL = f"""
WITH {sp.TOP10},
a AS (SELECT query_id, id, rank FROM hits WHERE config = 'config_a'),
b AS (SELECT query_id, id, rank FROM hits WHERE config = 'config_b'),
j AS (SELECT coalesce(a.query_id, b.query_id) AS query_id, a.rank AS ra, b.rank AS rb
      FROM a FULL OUTER JOIN b ON a.query_id = b.query_id AND a.id = b.id)
SELECT query_id, count(ra)::BIGINT AS n_a, count(rb)::BIGINT AS n_b,
       count_if(ra IS NOT NULL AND rb IS NOT NULL)::BIGINT AS n_common,
       count_if(ra IS NOT NULL AND rb IS NOT NULL)::DOUBLE / count(*) AS jaccard,
       avg(abs(ra - rb))::DOUBLE AS rank_shift
FROM j GROUP BY query_id
"""

_RESOLVED = """resolved AS (
  SELECT query_id, id, arg_max(grade, (judged_at, grade)) FILTER (WHERE grade IS NOT NULL) AS grade,
         count(*) AS n_judgments, min(grade) <> max(grade) AS disagree
  FROM relevance_judgments GROUP BY query_id, id HAVING count(grade) > 0)"""

RESOLVE_JUDGMENTS_SQL = f"""
WITH {_RESOLVED}
SELECT query_id, id, grade::INT AS grade, n_judgments::BIGINT AS n_judgments, disagree FROM resolved
"""


def _metrics_sql(hits_cte: str, members: str) -> str:
    """SQL for the per-query metrics given a `hits` CTE and the collection members (config, id)."""
    return f"""{hits_cte}, {_RESOLVED},
judged AS (SELECT m.config, r.query_id, r.id, r.grade FROM resolved r JOIN ({members}) m ON m.id = r.id),
ideal AS (SELECT config, query_id, sum((pow(2, grade) - 1) / log2(pos + 1)) AS idcg FROM (
  SELECT *, row_number() OVER (PARTITION BY config, query_id ORDER BY grade DESC, id) AS pos FROM judged)
  WHERE pos <= 10 GROUP BY config, query_id),
tot AS (SELECT config, query_id, count_if(grade >= 2) AS n_rel FROM judged GROUP BY config, query_id
        HAVING count_if(grade >= 2) > 0),
hg AS (SELECT h.config, h.query_id, h.rank, coalesce(j.grade, 0) AS g FROM hits h
       LEFT JOIN judged j ON j.config = h.config AND j.query_id = h.query_id AND j.id = h.id WHERE h.rank <= 10),
ha AS (SELECT config, query_id, count_if(g >= 2) AS rel_hits, min(CASE WHEN g >= 2 THEN rank END) AS first_rel,
              sum((pow(2, g) - 1) / log2(rank + 1)) AS dcg FROM hg GROUP BY config, query_id),
metrics AS (
  SELECT t.config, t.query_id, coalesce(ha.rel_hits, 0)::DOUBLE / 10 AS precision_at_10,
         coalesce(ha.rel_hits, 0)::DOUBLE / t.n_rel AS recall_at_10,
         coalesce(1.0 / ha.first_rel, 0)::DOUBLE AS reciprocal_rank,
         coalesce(ha.dcg / i.idcg, 0)::DOUBLE AS ndcg_at_10
  FROM tot t LEFT JOIN ideal i USING (config, query_id) LEFT JOIN ha USING (config, query_id))"""


RETRIEVAL_METRICS_SQL = f"""
WITH {_metrics_sql(sp.TOP10, "SELECT collection AS config, id FROM coll")}
SELECT * FROM metrics
"""

EVALUATE_CONFIGS_SQL = f"""
WITH {_metrics_sql(sp.TOP10, "SELECT collection AS config, id FROM coll")},
w AS (SELECT a.config, count_if(a.ndcg_at_10 > b.ndcg_at_10) AS wins FROM metrics a JOIN metrics b
      ON a.query_id = b.query_id AND a.config <> b.config GROUP BY a.config)
SELECT m.config, count(*)::BIGINT AS n_queries, avg(precision_at_10) AS mean_precision_at_10,
       avg(recall_at_10) AS mean_recall_at_10, avg(reciprocal_rank) AS mrr, avg(ndcg_at_10) AS mean_ndcg_at_10,
       coalesce(any_value(w.wins), 0)::BIGINT AS wins
FROM metrics m LEFT JOIN w USING (config) GROUP BY m.config
"""

HASH_EMBED_QUERIES_SQL = f"""
WITH src AS (SELECT query_id, regexp_replace(query_text, '[{sp.WS}]+', ' ', 'g') AS t FROM eval_queries),
{sp.hashed("hq", "src", ["query_id"], "t")},
{sp.dense("dq", "src", ["query_id"], "hq")}
SELECT query_id, 'hashing-384' AS model, embedding FROM dq
"""

_HASH_DOCS = f"""{sp.LATEST}, {sp.INPUTS},
docs_src AS (SELECT id, 'config_a' AS config, text_config_a AS t FROM inputs
             UNION ALL SELECT id, 'config_b', text_config_b FROM inputs),
{sp.hashed("hd", "docs_src", ["id", "config"], "t")}"""

_HASHING_HITS = f"""{_HASH_DOCS}, {sp.USABLE},
members AS (SELECT u.config, l.id FROM latest l JOIN usable u ON u.id = l.id),
qsrc AS (SELECT query_id, regexp_replace(query_text, '[{sp.WS}]+', ' ', 'g') AS t FROM eval_queries),
{sp.hashed("hq", "qsrc", ["query_id"], "t")},
pairs AS (SELECT q.query_id, m.config, m.id FROM (SELECT DISTINCT query_id FROM hq) q
          CROSS JOIN members m WHERE (m.id, m.config) IN (SELECT (id, config) FROM hd)),
{sp.hashed_scores("sc", "hq", ["query_id"], "hd", ["id", "config"], "pairs")},
hits AS (SELECT config, query_id, rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY config, query_id ORDER BY score DESC, id) AS rank FROM sc)
  WHERE rank <= 10)"""

COMPARE_MODELS_SQL = f"""
WITH {_metrics_sql(sp.TOP10, "SELECT collection AS config, id FROM coll")},
stored AS (SELECT 'encoder-small-v1' AS model, * FROM metrics)
SELECT model, config, count(*)::BIGINT AS n_queries, avg(precision_at_10) AS mean_precision_at_10,
       avg(recall_at_10) AS mean_recall_at_10, avg(reciprocal_rank) AS mrr, avg(ndcg_at_10) AS mean_ndcg_at_10
FROM stored GROUP BY model, config
UNION ALL
SELECT * FROM (
WITH {_metrics_sql(_HASHING_HITS, "SELECT config, id FROM members")}
SELECT 'hashing-384' AS model, config, count(*)::BIGINT, avg(precision_at_10), avg(recall_at_10),
       avg(reciprocal_rank), avg(ndcg_at_10)
FROM metrics GROUP BY config)
"""
