"""A saved encoding run: rows of all files belong together by position alone."""

from __future__ import annotations

import numpy as np
import pytest

from promptlake.runtime import fresh_dir
from promptlake.sources.encoding_run import MisalignedRun, read_encoding_run
from promptlake.sources.metadata_csv import METADATA_SCHEMA, write_metadata_csv


def _run(spark, tmp_path, rows_b=5):
    # Made-up records; their values are the ones that CSV files tend to lose.
    odd = [None, "", "None", "N/A", 'a "quoted", value\nand a second line']
    rows = [(f"pk_{9 - i:05d}", v, "", None, [v, ""], v, v or "", v or "") for i, v in enumerate(odd)]
    path = fresh_dir(spark, "run_test")
    write_metadata_csv(spark.createDataFrame(rows, METADATA_SCHEMA).coalesce(1), path)
    matrix = np.arange(10, dtype=np.float32).reshape(5, 2)
    for config, n in (("a", 5), ("b", rows_b)):
        (tmp_path / config).mkdir()
        np.save(tmp_path / config / "0.npy", matrix[:2])
        np.save(tmp_path / config / "1.npy", matrix[2:n])
    return rows, matrix, read_encoding_run(spark, {c: str(tmp_path / c) for c in "ab"}, path)


def test_rows_keep_their_place_across_files(spark, tmp_path):
    rows, matrix, run = _run(spark, tmp_path)
    got = {(r.config, r.id): r for r in run.collect()}
    assert len(got) == 10
    for config in "ab":
        for row, vector in zip(rows, matrix):
            found = got[config, row[0]]
            assert tuple(found[name] for name in METADATA_SCHEMA.names) == row
            assert found.embedding == vector.tolist()


def test_a_matrix_of_another_length_fails(spark, tmp_path):
    with pytest.raises(MisalignedRun, match="b has 4 vectors for 5 records"):
        _run(spark, tmp_path, rows_b=4)
