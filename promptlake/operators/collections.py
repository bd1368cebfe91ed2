"""Vector collections as Parquet tables: create, add, fetch.

A collection is a named folder of (id, document, embedding, metadata) rows.
Records are attached to their vectors by joining on id, never by position.
Files are range-partitioned and sorted by id, so the Parquet min/max
statistics let a lookup by id skip every file and row group that cannot
hold it.

Appends are not transactional: one writer per collection at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.runtime import fresh_dir, materialize, path_exists, write_and_read

RECORD_COLUMNS = ["id", "document", "embedding", "metadata"]
DEFAULT_INCLUDE = ["document", "metadata"]


class CollectionError(ValueError):
    """A load that would break a collection's rules."""


def collection_records(records: DataFrame, vectors: DataFrame) -> DataFrame:
    """Shape prompt records with their vectors: raw content as document, fields as metadata.

    `records` has id, content, title, category, subcategory and tags;
    `vectors` has id and embedding.  Ids missing on either side are left out.
    """
    return records.join(vectors.select("id", "embedding"), "id", "inner").select(
        "id",
        F.col("content").alias("document"),
        "embedding",
        F.struct("title", "category", "subcategory", "tags").alias("metadata"),
    )


def _write(records: DataFrame, path: str, mode: str, extra: list[str] = []) -> None:
    (records.select(*RECORD_COLUMNS, *extra)
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .write.mode(mode).parquet(path))


def check_load(records: DataFrame, dim: int | None = None) -> None:
    """Fail when a load repeats an id or, given `dim`, holds a vector of another length.

    Both checks are one aggregation: rows against distinct ids, and a count of
    vectors of the wrong length.
    """
    wrong = F.col("embedding").isNull() | (F.size("embedding") != F.lit(dim if dim is not None else -1))
    row = records.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count_if(wrong if dim is not None else F.lit(False)).alias("wrong"),
    ).first()
    if row.rows != row.ids:
        raise CollectionError("the load holds the same id more than once")
    if row.wrong:
        raise CollectionError(f"the load holds vectors whose length is not {dim}")


def create_collection(records: DataFrame, path: str, dim: int | None = None) -> DataFrame:
    """Create a collection at `path` from `records`; fails if it already exists."""
    spark = records.sparkSession
    if path_exists(spark, path):
        raise CollectionError(f"collection already exists: {path}")
    check_load(records, dim)
    _write(records, path, "errorifexists")
    return open_collection(spark, path)


def open_collection(spark: SparkSession, path: str) -> DataFrame:
    """The records of the collection stored at `path`."""
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


def add_to_collection(records: DataFrame, path: str, dim: int | None = None) -> int:
    """Append the records whose id is not stored yet; returns how many were added.

    A stored id is skipped even when its record changed, so repeating a load
    changes nothing.  The new rows are computed and checkpointed before the
    append, so the read of stored ids never sees the files being written.
    """
    spark = records.sparkSession
    check_load(records, dim)
    stored = open_collection(spark, path).select("id")
    fresh = materialize(records.select(*RECORD_COLUMNS).join(stored, "id", "left_anti"))
    n = fresh.count()
    if n:
        _write(fresh, path, "append")
    return n


def refresh_collection(stored: DataFrame, records: DataFrame, path: str, input_text: Callable[[Column, Column], Column],
                       encode: Callable[[Column], Column]) -> DataFrame:
    """Write `stored` brought up to date with `records` as a new collection at `path`.

    `records` has id, document and metadata, each id once.  Its records
    replace stored ones by id; stored records that it leaves out stay.  A
    vector is encoded only if its input text is new or differs, where
    `input_text` makes the text from a record's document and metadata.

    Returns the new collection with `change`: new, reencoded, updated (only
    document or metadata differ) or unchanged.  The collection read from is
    left as it is, so readers can go on using it until they switch.
    """
    fields = F.struct("document", "metadata")
    old = stored.select("id", fields.alias("old"), "embedding")
    both = records.select("id", fields.alias("new")).join(old, "id", "full_outer")
    text = input_text(F.col("new.document"), F.col("new.metadata"))
    change = (F.when(F.col("new").isNull(), "unchanged").when(F.col("old").isNull(), "new")
              .when(text != input_text(F.col("old.document"), F.col("old.metadata")), "reencoded")
              .when(~F.col("new").eqNullSafe(F.col("old")), "updated").otherwise("unchanged"))
    # Written once, so encoding neither repeats the join nor sees records that keep their vector.
    planned = write_and_read(
        both.select("id", F.coalesce("new", "old").alias("record"), "embedding", change.alias("change"))
        .select("id", "record.document", "record.metadata", "embedding", "change"),
        fresh_dir(stored.sparkSession, "collection_refresh"))
    to_encode = F.col("change").isin("new", "reencoded")
    encoded = planned.where(to_encode).withColumn(
        "embedding", encode(input_text(F.col("document"), F.col("metadata"))))
    _write(planned.where(~to_encode).unionByName(encoded), path, "errorifexists", ["change"])
    return stored.sparkSession.read.parquet(path)


def get_records(collection: DataFrame, ids: list[str] | DataFrame, include: list[str] = DEFAULT_INCLUDE) -> DataFrame:
    """Records whose id is requested, with `include` fields; unknown ids give no row.

    A short list becomes an ``IN`` filter pushed into the Parquet scan; a
    DataFrame of ids is matched with a semi join, so repeated ids give one row.
    """
    if isinstance(ids, DataFrame):
        found = collection.join(ids.select("id"), "id", "left_semi")
    else:
        found = collection.where(F.col("id").isin(list(dict.fromkeys(ids))))
    return found.select("id", *include)
