"""One large JSON array file, read by many tasks.

A JSON array has no line to split at, and a brace may close an object or stand
inside a string.  So the file is cut at every closing brace, wherever Spark's
own file splits begin, and each piece tells how many quotes it holds.  A first
pass sums those up per split.  From these sums every split knows whether it
begins inside a string, a running sum tells the same for each piece, and with
it which braces close an object.  The pieces of an object, also those that lie
in different splits, are then joined and parsed.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlake.runtime import fresh_dir, session_setting, write_and_read


def read_json_array(spark: SparkSession, path: str, schema: T.StructType, part_bytes: int | None = None) -> DataFrame:
    """The objects of the JSON array in the one file at `path`, a row each, in no particular order.

    Objects are flat: their values may be lists, but not objects.  A missing
    field is null, and so is a value of the wrong type.  An empty array gives
    no rows.  A file that ends before its array does raises ValueError.
    `part_bytes` is the size of the parts that tasks read, by default Spark's.
    """
    size = None if part_bytes is None else str(part_bytes)
    with (session_setting(spark, "spark.sql.files.maxPartitionBytes", size),
          session_setting(spark, "spark.sql.files.openCostInBytes", None if size is None else "0")):
        objects = _join_pieces(spark, path)
    return objects.select(F.from_json("object", schema).alias("row")).select("row.*")


def _join_pieces(spark: SparkSession, path: str) -> DataFrame:
    """(object): the text of every object, written."""
    text = F.col("value")
    # An escaped character is never a quote that opens or closes a string, and no escape reaches across a brace.
    quotes = F.regexp_count(F.regexp_replace(text, r"(?s)\\.", ""), F.lit('"'))
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("n"),
        text.alias("text"), quotes.alias("quotes"))
    is_end = F.col("text").rlike(r"\A\s*(\[\s*)?\]\s*\z")
    parts = pieces.groupBy("part").agg(F.sum("quotes").alias("quotes"), F.max_by(is_end, "n").alias("ends")
                                       ).orderBy("part").collect()
    quotes_before = list(accumulate((p["quotes"] for p in parts), initial=0))
    if not parts or quotes_before[-1] % 2 or not parts[-1]["ends"]:
        raise ValueError(f"the JSON array in {path} does not end")

    starts = spark.createDataFrame([(p["part"], q) for p, q in zip(parts, quotes_before)], "part long, before long")
    order = Window.partitionBy("part").orderBy("n")
    upto = F.col("before") + F.sum("quotes").over(order)
    placed = pieces.join(F.broadcast(starts), "part").select("part", "n", "text", (upto % 2 == 0).alias("closes"))
    # Objects are numbered within each part; what follows the last of them belongs to the first of a later part.
    number = F.coalesce(F.sum(F.col("closes").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = write_and_read(placed.withColumn("number", number), fresh_dir(spark, "json_pieces"))
    closed = {r["part"]: r["closed"] for r in placed.groupBy("part").agg(F.count_if("closes").alias("closed")).collect()}
    earlier = accumulate((closed[p["part"]] for p in parts), initial=0)
    offsets = spark.createDataFrame([(p["part"], e) for p, e in zip(parts, earlier)], "part long, earlier long")
    # The last piece holds no object but the end of the array.
    final = parts[-1]["part"]
    last = placed.where(F.col("part") == final).agg(F.max("n")).first()[0]
    objects = placed.where((F.col("part") != final) | (F.col("n") < last)).join(
        F.broadcast(offsets), "part").groupBy((F.col("earlier") + F.col("number")).alias("object")).agg(
        F.array_sort(F.collect_list(F.struct("part", "n", "text"))).alias("pieces"))
    whole = F.concat(F.array_join("pieces.text", "}"), F.lit("}"))
    return write_and_read(objects.select(F.regexp_replace(whole, r"\A[^{]*", "").alias("object")),
                          fresh_dir(spark, "json_objects"))

