"""Finished encoding runs saved as matrix files beside an aligned metadata file.

Nothing but its position links a matrix row to its record: row i of every
matrix belongs to record i of the metadata.  Matrices and metadata may each be
split into files, which follow one another in path order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.runtime import fresh_dir, write_and_read
from promptlake.sources.metadata_csv import read_metadata_csv
from promptlake.sources.npy_shards import number_rows, read_npy_shards


class MisalignedRun(ValueError):
    """A matrix and the metadata of one run differ in their number of rows."""


def read_encoding_run(spark: SparkSession, matrix_dirs: dict[str, str], metadata_path: str,
                      glob: str = "*.npy") -> DataFrame:
    """(config, embedding) and the metadata columns: every record once per configuration.

    `matrix_dirs` maps each configuration to the folder of its matrix files.
    """
    # Written once, since the order within a file is only stable within one read.
    records = write_and_read(read_metadata_csv(spark, metadata_path, with_positions=True),
                             fresh_dir(spark, "run_metadata"))
    first = records.groupBy("path").agg(F.min("order").alias("_first"))
    records = records.join(first, "path").withColumn("pos", F.col("order") - F.col("_first"))
    records = number_rows(records, "path", "pos").drop("path", "order", "_first", "pos")
    expected = records.count()
    out = None
    for config, folder in matrix_dirs.items():
        matrix = write_and_read(read_npy_shards(spark, folder, glob), fresh_dir(spark, "run_matrix"))
        found = matrix.count()
        if found != expected:
            raise MisalignedRun(f"{config} has {found} vectors for {expected} records")
        joined = number_rows(matrix, "path", "pos").select("row", "embedding").join(records, "row").drop("row")
        joined = joined.select(F.lit(config).alias("config"), "*")
        out = joined if out is None else out.unionByName(joined)
    return out
