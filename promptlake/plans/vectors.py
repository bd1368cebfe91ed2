"""Jobs over stored vectors and collections: encoding, health checks, collections, lookups."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.functions.hashing import HASH_DIM, hash_embedding
from promptlake.operators import vectors as vo
from promptlake.operators.collections import (
    RECORD_COLUMNS, add_to_collection, collection_records, create_collection, get_records, open_collection,
    refresh_collection)
from promptlake.operators.encoding import embed_text as embed_column
from promptlake.operators.encoding import encode_inputs, hash_vectors, hashing_encoder
from promptlake.operators.inputs import CONFIGS, INPUT_COLUMNS, record_input
from promptlake.operators.learned_encoder import LEARNED_DIM, LEARNED_MODEL, batch_encoder, learn_encoder
from promptlake.operators.revisions import merge_revisions
from promptlake.plans import sql_parts as sp
from promptlake.plans.corpus import MERGED
from promptlake.plans.tables import (
    STORED_MODEL, collections, inputs, latest_prompts, prompts, stored_vectors)
from promptlake.runtime import fresh_dir, materialize, read_table, write_and_read
from promptlake.sources.corpus import PROMPT_COLUMNS
from promptlake.sources.exports import parse_export_lines
from promptlake.sources.vector_store import read_vectors, write_vectors


def encode_corpus_hashing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashing vectors of both input texts of every latest record, stored by model and config."""
    path = fresh_dir(spark, "hash_vectors")
    write_vectors(hash_vectors(inputs(spark, tables_dir)), path)
    return read_vectors(spark, path)


def encode_corpus(spark: SparkSession, tables_dir: str, make_encoder=None, model: str = LEARNED_MODEL,
                  dim: int = LEARNED_DIM) -> DataFrame:
    """Both input texts of every latest record through a pluggable encoder, stored by model and config.

    `make_encoder` builds the model once per Python worker (for example
    ``onnx_sentence_encoder(model_path, tokenizer_path)``); without one, an
    encoder learned from the texts runs through the same batched path.
    """
    path = fresh_dir(spark, "encoded_vectors")
    texts = materialize(inputs(spark, tables_dir).select("id", *INPUT_COLUMNS.values()))
    make_encoder = make_encoder or batch_encoder(spark, learn_encoder(texts, INPUT_COLUMNS["config_b"], dim))
    write_vectors(encode_inputs(texts, make_encoder, model, dim), path)
    return read_vectors(spark, path)


def embed_text(spark: SparkSession, tables_dir: str, make_encoder=None, dim: int = HASH_DIM) -> DataFrame:
    """Vectors of the evaluation query texts through a pluggable encoder, 64 texts per call."""
    q = read_table(spark, tables_dir, "eval_queries")
    enc = make_encoder or (lambda: hashing_encoder(dim))
    return q.select("query_id", "query_text", embed_column("query_text", enc, dim).alias("embedding"))


def embedding_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector count and length range per stored model and configuration."""
    return vo.embedding_shape(stored_vectors(spark, tables_dir))


def validate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect, repeat and coverage counts of the stored vectors."""
    return vo.validate_vectors(stored_vectors(spark, tables_dir), prompts(spark, tables_dir).select("id"))


def alignment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the metadata and of each stored vector set, and those unmatched."""
    return vo.alignment_counts(prompts(spark, tables_dir).select("id"), stored_vectors(spark, tables_dir),
                               STORED_MODEL)


def write_vectors_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every usable vector partitioned by model and config; read one partition back."""
    path = fresh_dir(spark, "vectors")
    write_vectors(vo.usable_vectors(stored_vectors(spark, tables_dir)), path)
    return read_vectors(spark, path, model=STORED_MODEL, config="config_b")


def _load(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Create one collection per configuration under `root`; returns their records read back."""
    recs = materialize(collections(spark, tables_dir))
    out = None
    for cfg in CONFIGS:
        coll = create_collection(recs.where(F.col("collection") == cfg).drop("collection"), f"{root}/{cfg}",
                                 vo.EMBEDDING_DIM)
        coll = coll.select(F.lit(cfg).alias("collection"), "*")
        out = coll if out is None else out.unionByName(coll)
    return out


def _unmatched_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configuration, usable vectors without a prompt and prompts without a usable vector."""
    latest_ids = latest_prompts(spark, tables_dir).select("id").withColumn("_p", F.lit(True))
    vec = vo.usable_vectors(stored_vectors(spark, tables_dir), STORED_MODEL).select("config", "id")
    rows = []
    for cfg in CONFIGS:
        v = vec.where(F.col("config") == cfg).withColumn("_v", F.lit(True))
        both = latest_ids.join(v.drop("config"), "id", "full_outer")
        rows.append(both.agg(
            F.lit(cfg).alias("collection"),
            F.count_if(F.col("_p").isNull()).alias("vectors_without_prompt"),
            F.count_if(F.col("_v").isNull()).alias("prompts_without_vector")))
    return rows[0].unionByName(rows[1])


def load_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the config_a and config_b collections and report what was left unmatched."""
    root = fresh_dir(spark, "collections")
    loaded = _load(spark, tables_dir, root)
    write_and_read(_unmatched_report(spark, tables_dir), f"{root}/_unmatched")
    return loaded


def fetch_records_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prompt id plus one unknown id looked up in both collections, all fields included."""
    loaded = _load(spark, tables_dir, fresh_dir(spark, "collections"))
    wanted = prompts(spark, tables_dir).select("id").unionByName(spark.createDataFrame([("pk_missing",)], "id string"))
    out = None
    for cfg in CONFIGS:
        coll = loaded.where(F.col("collection") == cfg).drop("collection")
        got = get_records(coll, wanted, ["document", "embedding", "metadata"]).select(F.lit(cfg).alias("collection"), "*")
        out = got if out is None else out.unionByName(got)
    return out


def collection_add_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the collections, then add records from the merged corpus twice; stored ids are kept."""
    root = fresh_dir(spark, "collections")
    _load(spark, tables_dir, root)
    records, _ = parse_export_lines(read_table(spark, tables_dir, "prompt_exports"))
    merged = merge_revisions(prompts(spark, tables_dir), records.select(*PROMPT_COLUMNS))
    vectors = vo.usable_vectors(stored_vectors(spark, tables_dir), STORED_MODEL)
    for _ in range(2):
        for cfg in CONFIGS:
            batch = collection_records(merged, vectors.where(F.col("config") == cfg))
            add_to_collection(batch, f"{root}/{cfg}", vo.EMBEDDING_DIM)
    out = None
    for cfg in CONFIGS:
        coll = open_collection(spark, f"{root}/{cfg}").select(F.lit(cfg).alias("collection"), "id", "document",
                                                             "metadata")
        out = coll if out is None else out.unionByName(coll)
    return out


def refresh_search_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashing-encoded collections after a delivery of exports, and what it changed in each record.

    Both collections are first built from the corpus, then refreshed with the
    corpus that the exports were merged into.
    """
    root = fresh_dir(spark, "refreshed_collections")
    exported, _ = parse_export_lines(read_table(spark, tables_dir, "prompt_exports"))
    fields = F.struct("title", "category", "subcategory", "tags").alias("metadata")
    before = latest_prompts(spark, tables_dir).select("id", F.col("content").alias("document"), fields)
    after = materialize(merge_revisions(prompts(spark, tables_dir), exported.select(*PROMPT_COLUMNS)).select(
        "id", F.col("content").alias("document"), fields))
    out = None
    for cfg in CONFIGS:
        text = partial(record_input, cfg)
        built = before.withColumn("embedding", hash_embedding(text(F.col("document"), F.col("metadata"))))
        stored = create_collection(materialize(built), f"{root}/{cfg}/built", HASH_DIM)
        coll = refresh_collection(stored, after, f"{root}/{cfg}/refreshed", text, hash_embedding)
        coll = coll.select(F.lit(cfg).alias("collection"), *RECORD_COLUMNS, "change")
        out = coll if out is None else out.unionByName(coll)
    return out


def config_vector_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id stored in both collections: cosine between its two vectors."""
    recs = collections(spark, tables_dir)
    a = recs.where(F.col("collection") == "config_a")
    b = recs.where(F.col("collection") == "config_b")
    return vo.config_vector_agreement(a, b)


# Reference SQL (DuckDB, tables registered as views under their names) restating each job's result.

EMBEDDING_SHAPE_SQL = """
SELECT model, config, count(embedding)::BIGINT AS vectors, min(len(embedding))::BIGINT AS min_dim,
       max(len(embedding))::BIGINT AS max_dim, count(DISTINCT CASE WHEN embedding IS NOT NULL THEN id END)::BIGINT
       AS distinct_ids
FROM prompt_vectors GROUP BY model, config
"""

_PROBLEM = """CASE WHEN embedding IS NULL THEN 'null' WHEN len(embedding) <> 384 THEN 'wrong_dimension'
  WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non_finite'
  WHEN NOT list_bool_or(list_transform(embedding, lambda x: x <> 0)) THEN 'zero' END"""

VALIDATE_VECTORS_SQL = f"""
WITH t AS (SELECT *, {_PROBLEM} AS problem FROM prompt_vectors),
p AS (SELECT DISTINCT id FROM prompts),
per_id AS (SELECT model, config, id, bool_or(problem IS NULL) AS valid FROM t GROUP BY model, config, id),
ids AS (SELECT model, config, count_if(valid) AS valid_ids,
               count_if(id NOT IN (SELECT id FROM p)) AS orphan_ids,
               (SELECT count(*) FROM p) - count_if(valid AND id IN (SELECT id FROM p)) AS missing_ids
        FROM per_id GROUP BY model, config),
d AS (SELECT model, config, count(*) AS n FROM (SELECT DISTINCT * FROM prompt_vectors) GROUP BY model, config),
a AS (SELECT model, config, count(*) AS rows, count_if(coalesce(problem = 'null', false)) AS null_vectors,
             count_if(coalesce(problem = 'wrong_dimension', false)) AS wrong_dimension,
             count_if(coalesce(problem = 'non_finite', false)) AS non_finite,
             count_if(coalesce(problem = 'zero', false)) AS zero_vectors,
             min(CASE WHEN problem IS NULL THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END) AS min_norm,
             max(CASE WHEN problem IS NULL THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END) AS max_norm
      FROM t GROUP BY model, config)
SELECT a.model, a.config, rows::BIGINT AS rows, (rows - d.n)::BIGINT AS repeated_rows, null_vectors::BIGINT AS null_vectors,
       wrong_dimension::BIGINT AS wrong_dimension, non_finite::BIGINT AS non_finite, zero_vectors::BIGINT AS zero_vectors,
       valid_ids::BIGINT AS valid_ids, orphan_ids::BIGINT AS orphan_ids, missing_ids::BIGINT AS missing_ids,
       min_norm, max_norm
FROM a JOIN d USING (model, config) JOIN ids USING (model, config)
"""

ALIGNMENT_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT id FROM prompts),
va AS (SELECT DISTINCT id FROM prompt_vectors WHERE model = 'encoder-small-v1' AND config = 'config_a'
       AND embedding IS NOT NULL),
vb AS (SELECT DISTINCT id FROM prompt_vectors WHERE model = 'encoder-small-v1' AND config = 'config_b'
       AND embedding IS NOT NULL)
SELECT 'metadata' AS artifact, (SELECT count(*) FROM m)::BIGINT AS ids, 0::BIGINT AS only_here, 0::BIGINT AS missing_here
UNION ALL
SELECT 'vectors_config_a', (SELECT count(*) FROM va), (SELECT count(*) FROM va WHERE id NOT IN (SELECT id FROM m)),
       (SELECT count(*) FROM m WHERE id NOT IN (SELECT id FROM va))
UNION ALL
SELECT 'vectors_config_b', (SELECT count(*) FROM vb), (SELECT count(*) FROM vb WHERE id NOT IN (SELECT id FROM m)),
       (SELECT count(*) FROM m WHERE id NOT IN (SELECT id FROM vb))
"""

WRITE_VECTORS_PARTITIONED_SQL = f"""
WITH {sp.USABLE.replace("model = 'encoder-small-v1' AND ", "")}
SELECT id, model, config, embedding FROM usable WHERE model = 'encoder-small-v1' AND config = 'config_b'
"""

LOAD_COLLECTIONS_SQL = f"""
WITH {sp.COLLECTIONS}
SELECT collection, id, document, embedding, metadata FROM coll
"""

FETCH_RECORDS_BY_ID_SQL = f"""
WITH {sp.COLLECTIONS}
SELECT collection, id, document, embedding, metadata FROM coll
WHERE id IN (SELECT id FROM prompts UNION SELECT 'pk_missing')
"""

COLLECTION_ADD_INCREMENTAL_SQL = f"""
WITH {sp.COLLECTIONS}
SELECT collection, id, document, metadata FROM coll
"""

CONFIG_VECTOR_AGREEMENT_SQL = f"""
WITH {sp.COLLECTIONS}
SELECT a.id, a.metadata.category AS category, round({sp.cosine('a.embedding', 'b.embedding')}, 6) AS cosine
FROM coll a JOIN coll b ON a.id = b.id AND a.collection = 'config_a' AND b.collection = 'config_b'
"""

ENCODE_CORPUS_HASHING_SQL = f"""
WITH {sp.LATEST}, {sp.INPUTS},
docs_src AS (SELECT id, 'config_a' AS config, text_config_a AS t FROM inputs
             UNION ALL SELECT id, 'config_b', text_config_b FROM inputs),
{sp.hashed("hd", "docs_src", ["id", "config"], "t")},
{sp.dense("dd", "docs_src", ["id", "config"], "hd")}
SELECT id, 'hashing-384' AS model, config, embedding FROM dd
"""

_STARTED = sp.LATEST.replace("latest AS", "started AS")
_STARTED_INPUTS = sp.INPUTS.replace("inputs AS", "started_inputs AS").replace("FROM latest", "FROM started")
_RECORD = "struct_pack(title := {0}.title, category := {0}.category, subcategory := {0}.subcategory, tags := {0}.tags)"

REFRESH_SEARCH_COLLECTIONS_SQL = f"""
WITH {_STARTED}, {_STARTED_INPUTS}, {MERGED}, {sp.INPUTS},
docs_src AS (SELECT id, 'config_a' AS config, text_config_a AS t FROM inputs
             UNION ALL SELECT id, 'config_b', text_config_b FROM inputs),
started_src AS (SELECT id, 'config_a' AS config, text_config_a AS t FROM started_inputs
                UNION ALL SELECT id, 'config_b', text_config_b FROM started_inputs),
{sp.hashed("hd", "docs_src", ["id", "config"], "t")},
{sp.dense("dd", "docs_src", ["id", "config"], "hd")}
SELECT dd.config AS collection, n.id, n.content AS document, dd.embedding, {_RECORD.format("n")} AS metadata,
       CASE WHEN o.id IS NULL THEN 'new' WHEN s.t <> d.t THEN 'reencoded'
            WHEN n.content IS DISTINCT FROM o.content OR n.title IS DISTINCT FROM o.title
              OR n.category IS DISTINCT FROM o.category OR n.subcategory IS DISTINCT FROM o.subcategory
              OR n.tags IS DISTINCT FROM o.tags THEN 'updated'
            ELSE 'unchanged' END AS change
FROM dd JOIN inputs n USING (id) JOIN docs_src d ON d.id = dd.id AND d.config = dd.config
LEFT JOIN started_inputs o ON o.id = dd.id LEFT JOIN started_src s ON s.id = dd.id AND s.config = dd.config
"""
