"""Headed CSV files of embedding metadata that read back exactly as written.

Spark's defaults lose information here: records with newlines split, null and
"" merge, and arrays cannot be stored.  The options below keep every value:
quotes are escaped by doubling, null is written as the marker \\N, white space
at the ends is kept, and tag lists travel as JSON arrays.  Text that itself
starts with a backslash gets one more in front, removed again on reading, so
no text can be mistaken for the null marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written in place of null, so that null and "" stay apart.
NULL_MARKER = "\\N"
BACKSLASH = "\\"

METADATA_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("content", T.StringType()),
    T.StructField("text_config_a", T.StringType()),
    T.StructField("text_config_b", T.StringType()),
])

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
}


def _escape(c: Column) -> Column:
    return F.when(c.startswith(BACKSLASH), F.concat(F.lit(BACKSLASH), c)).otherwise(c)


def _unescape(c: Column) -> Column:
    return F.when(c.startswith(BACKSLASH), F.substring(c, 2, 2**31 - 1)).otherwise(c)


def write_metadata_csv(df: DataFrame, path: str) -> None:
    """Write the metadata columns as headed CSV; array columns become JSON text."""
    out = df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType)
        else _escape(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])
    (out.write.mode("errorifexists").options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "true")
        .csv(path))


def read_metadata_csv(spark: SparkSession, path: str, schema: T.StructType = METADATA_SCHEMA, *,
                      with_positions: bool = False) -> DataFrame:
    """Read files written by `write_metadata_csv` back with a declared schema.

    With positions, `path` and `order` tell each record's file and, by
    comparison within that file, its place.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.ArrayType) else f
        for f in schema.fields
    ])
    raw = (spark.read.schema(text_schema).options(**_CSV_OPTIONS)
           .option("multiLine", "true").option("mode", "FAILFAST")
           .option("recursiveFileLookup", "true").csv(path))
    places = [F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("order")]
    return raw.select(*(places if with_positions else []), *[
        F.from_json(F.col(f.name), f.dataType).alias(f.name) if isinstance(f.dataType, T.ArrayType)
        else _unescape(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ])
