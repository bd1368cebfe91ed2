"""Reduce prompt records to one row per id: its latest revision.

The latest revision has the highest version; ties go to the most likes, then
the greatest content in code point order, with null lowest at every step.
The choice is one ``max`` over a struct whose leading fields are those three
keys, so it aggregates partially on every executor before the shuffle: a
prompt id holding a large share of the rows is reduced map-side and never
gathered whole into one task.  Exact repeats collapse because they carry the
same struct; the remaining fields only break ties deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields that decide which revision of a prompt is the latest, in priority order.
REVISION_ORDER = ["version", "likes", "content"]


def _revision_struct(df: DataFrame) -> F.Column:
    rest = [c for c in df.columns if c not in REVISION_ORDER and c != "id"]
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(REVISION_ORDER)]
    return F.struct(*keys, *[F.col(c) for c in rest])


def latest_revisions(df: DataFrame, *, with_row_count: bool = False) -> DataFrame:
    """One row per distinct id (compared exactly) holding its latest revision.

    All columns of `df` are kept in their order.  With ``with_row_count`` an
    ``n_rows`` column counts the input rows of each id, repeats included.
    """
    rest = [c for c in df.columns if c not in REVISION_ORDER and c != "id"]
    aggs = [F.max(_revision_struct(df)).alias("_best")]
    if with_row_count:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    best = df.groupBy("id").agg(*aggs)
    picked = {c: F.col(f"_best._k{i}").alias(c) for i, c in enumerate(REVISION_ORDER)}
    picked.update({c: F.col(f"_best.{c}").alias(c) for c in rest})
    out = [F.col("id")] + [picked[c] for c in df.columns if c != "id"]
    if with_row_count:
        out.append(F.col("n_rows"))
    return best.select(*out)


def merge_revisions(*frames: DataFrame) -> DataFrame:
    """Pool record sets with the same columns and keep each id's latest revision.

    The result does not depend on the order of the inputs, and merging the
    same records again changes nothing.
    """
    pooled = frames[0]
    for f in frames[1:]:
        pooled = pooled.unionByName(f.select(*frames[0].columns))
    return latest_revisions(pooled)
