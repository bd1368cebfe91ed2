"""Health, shape and alignment of stored encoder vectors, and the choice of one vector per id.

A stored vector is usable when it is non-null, has the expected length, holds
only finite values and is not all zero.  Repeated rows count once, and when
several encoding runs wrote an id and configuration the latest run wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlake.functions import vectors as vx
from promptlake.operators.frames import stack_rows, with_scalar

EMBEDDING_DIM = vx.EMBEDDING_DIM


def usable_vectors(vectors: DataFrame, model: str | None = None, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One usable vector per (id, model, config): the one of the latest encoding run.

    The pick is a ``max`` over (encoded_at, embedding), which Spark combines
    on each executor before the shuffle by key.
    """
    df = vectors if model is None else vectors.where(F.col("model") == model)
    ok = df.where(vx.is_valid_vector("embedding", dim))
    best = ok.groupBy("id", "model", "config").agg(F.max(F.struct("encoded_at", "embedding")).alias("_b"))
    return best.select("id", "model", "config", F.col("_b.embedding").alias("embedding"))


def embedding_shape(vectors: DataFrame) -> DataFrame:
    """Per (model, config): non-null vectors, their length range and their distinct ids."""
    present = F.col("embedding").isNotNull()
    return vectors.groupBy("model", "config").agg(
        F.count("embedding").alias("vectors"),
        F.min(F.when(present, F.size("embedding"))).cast("bigint").alias("min_dim"),
        F.max(F.when(present, F.size("embedding"))).cast("bigint").alias("max_dim"),
        F.count_distinct(F.when(present, F.col("id"))).alias("distinct_ids"),
    )


def validate_vectors(vectors: DataFrame, prompt_ids: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Per (model, config): row, repeat and defect counts, id coverage and the norm range.

    `prompt_ids` has one column, id.  Everything is computed by aggregations
    and joins on id; no side is collected.
    """
    keys = ["model", "config"]
    problem = vx.vector_problem("embedding", dim)
    tagged = vectors.withColumn("_problem", problem)
    rows = tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_problem") == "null").alias("null_vectors"),
        F.count_if(F.col("_problem") == "wrong_dimension").alias("wrong_dimension"),
        F.count_if(F.col("_problem") == "non_finite").alias("non_finite"),
        F.count_if(F.col("_problem") == "zero").alias("zero_vectors"),
        F.min(F.when(F.col("_problem").isNull(), vx.norm("embedding"))).alias("min_norm"),
        F.max(F.when(F.col("_problem").isNull(), vx.norm("embedding"))).alias("max_norm"),
    )
    # One encoding run writes an id once, so its key tells repeats and the vectors need not be compared.
    distinct_rows = vectors.select(*keys, "id", "encoded_at").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct"))
    known = prompt_ids.select("id").distinct().withColumn("_known", F.lit(True))
    per_id = (tagged.groupBy(*keys, "id").agg(F.max(F.col("_problem").isNull()).alias("_valid"))
              .join(known, "id", "left"))
    ids = per_id.groupBy(*keys).agg(
        F.count_if(F.col("_valid")).alias("valid_ids"),
        F.count_if(F.col("_known").isNull()).alias("orphan_ids"),
        F.count_if(F.col("_valid") & F.col("_known").isNotNull()).alias("_valid_known"),
    )
    n_prompts = known.agg(F.count(F.lit(1)).alias("_n_prompts"))
    out = with_scalar(rows.join(distinct_rows, keys).join(ids, keys), n_prompts)
    return out.select(
        *keys, F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
        *[F.col(c).cast("bigint") for c in ["null_vectors", "wrong_dimension", "non_finite", "zero_vectors",
                                             "valid_ids", "orphan_ids"]],
        (F.col("_n_prompts") - F.col("_valid_known")).cast("bigint").alias("missing_ids"),
        "min_norm", "max_norm",
    )


def alignment_counts(prompt_ids: DataFrame, vectors: DataFrame, model: str,
                     configs: tuple[str, ...] = ("config_a", "config_b")) -> DataFrame:
    """Distinct ids of the metadata and of each vector set, and the ids unmatched either way.

    One shuffle by id brings every artifact's membership of an id together.
    """
    member = [prompt_ids.select("id", F.lit("metadata").alias("artifact"))]
    vec = vectors.where((F.col("model") == model) & F.col("embedding").isNotNull() & F.col("config").isin(*configs))
    member.append(vec.select("id", F.concat(F.lit("vectors_"), F.col("config")).alias("artifact")))
    names = ["metadata"] + [f"vectors_{c}" for c in configs]
    pooled = member[0].unionByName(member[1])
    per_id = pooled.groupBy("id").agg(*[
        F.max(F.col("artifact") == F.lit(n)).alias(n) for n in names
    ])
    aggs = [F.count_if(F.col("metadata")).alias("metadata__ids")]
    for n in names[1:]:
        aggs += [
            F.count_if(F.col(n)).alias(f"{n}__ids"),
            F.count_if(F.col(n) & ~F.col("metadata")).alias(f"{n}__only"),
            F.count_if(F.col("metadata") & ~F.col(n)).alias(f"{n}__missing"),
        ]
    wide = per_id.agg(*aggs)
    rows = [("metadata", [F.col("metadata__ids"), F.lit(0), F.lit(0)])]
    rows += [(n, [F.col(f"{n}__ids"), F.col(f"{n}__only"), F.col(f"{n}__missing")]) for n in names[1:]]
    out = stack_rows(wide, "artifact", rows, ["ids", "only_here", "missing_here"])
    return out.select("artifact", *[F.col(c).cast("bigint") for c in ["ids", "only_here", "missing_here"]])


def config_vector_agreement(collection_a: DataFrame, collection_b: DataFrame) -> DataFrame:
    """Cosine between each id's two configuration vectors, with its raw category."""
    a = collection_a.select("id", F.col("embedding").alias("_a"), F.col("metadata.category").alias("category"))
    b = collection_b.select("id", F.col("embedding").alias("_b"))
    return a.join(b, "id").select("id", "category", F.round(vx.cosine("_a", "_b"), 6).alias("cosine"))
