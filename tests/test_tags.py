"""Tag associations against counts of every tag set."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from promptlake.operators.tags import tag_associations


@pytest.mark.parametrize("n", [0, 40, 900])
def test_equal_brute_force_counts(spark, n):
    draw = random.Random(n)
    names = [" Python", "python", "SQL", "sql ", "Ärger", "java", "go", "c", "", None]
    rows = [([draw.choice(names) for _ in range(draw.randrange(7))] if i % 9 else None,) for i in range(n)]
    sets = Counter()
    for tags, in rows:
        own = sorted({t.strip().lower() for t in tags or [] if t and t.strip()})
        for size in range(1, len(own) + 1):
            sets.update(combinations(own, size))
    expected = {}
    for tags, count in sets.items():
        if len(tags) > 1 and count >= 3 and count >= 0.005 * n:
            for consequent in tags:
                left = tuple(t for t in tags if t != consequent)
                confidence = count / sets[left]
                expected[left, consequent] = (count, count / n, confidence, confidence / (sets[consequent,] / n))
    found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in tag_associations(
        spark.createDataFrame(rows, "tags array<string>")).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)
