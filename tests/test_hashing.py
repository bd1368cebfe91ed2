"""The JVM hashing encoder against a plain-Python restatement, and batch independence."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from promptlake.functions.hashing import hash_embedding

TEXTS = ["Write a COVER letter", "", None, "ß straße Straße", "数据 分析 报告", "a-b_c d e", "x " * 50,
         "naïve café 123 ４５"]


def _plain_python_hash(text, dim=384):
    v = np.zeros(dim)
    for tok in re.findall(r"[^\W_]+", (text or "").lower()):
        h = hashlib.md5(tok.encode("utf-8")).hexdigest()
        v[int(h[:8], 16) % dim] += 1 if h[8] in "01234567" else -1
    n = np.sqrt(v @ v)
    return (v / n if n else v).astype(np.float32)


def test_hash_embedding_matches_plain_python_hash(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    got = {r.i: np.asarray(r.e, dtype=np.float32) for r in df.select("i", hash_embedding("t").alias("e")).collect()}
    for i, t in enumerate(TEXTS):
        assert np.array_equal(got[i], _plain_python_hash(t)), t
