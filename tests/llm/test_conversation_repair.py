"""Repairs of damaged conversations against a search of all edits.  All chat turns here are made up."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest

from promptlake.llm import conversation_repair as cr

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COLUMNS = ("conv", "turn", "role", "text")
SCHEMA = "conv long, turn long, role string, text string"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        body = (text or "").strip(" \t\n\x0b\x0c\r")
        key = (role or "", text or "")
        out.append("blank" if not body else "duplicate" if key in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add(key)
    return out


def cheapest(turns):
    """All edit sequences in order of cost, then letters, until one gives a sound conversation."""
    marks, waiting, done = faults(turns), [(0, "", 0, 0, ())], set()
    while True:
        cost, letters, turn, seen, out = heapq.heappop(waiting)
        if turn == len(turns) and seen in (0, 3):
            return cost, letters, list(out)
        if (turn, seen) in done:
            continue
        done.add((turn, seen))
        steps = [(3, "I", turn, r, "") for r in ("user", "assistant")]
        if turn < len(turns):
            role, text = turns[turn][0] or "", turns[turn][1] or ""
            heapq.heappush(waiting, (cost + 4, letters + "D", turn + 1, seen, out))
            if marks[turn] in ("", "truncated"):
                extra = 3 if marks[turn] else 0
                steps += [(extra, "K", turn + 1, role, text)]
                steps += [(extra + 3, "R", turn + 1, r, text) for r in ("user", "assistant")]
        for price, letter, after, role, text in steps:
            if (seen, role[:1]) in NEXT:
                heapq.heappush(waiting, (cost + price, letters + letter, after, NEXT[seen, role[:1]],
                                         out + (f"{role}:{text}",)))


def repair(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as digest", "2 as kind", "3 as audit")
    reports = cr.report_conversations(df, *COLUMNS)
    repaired = cr.apply_edits(df, reports, *COLUMNS)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv is not None, r.conv, r.place)):
        texts.setdefault(r.conv, []).append(f"{r.role}:{r.text}")
    hashes = {r.conv: r.sha256 for r in cr.digest_conversations(repaired).collect()}
    assert hashes == {c: sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    return {r.conv: r for r in reports.collect()}, texts


@pytest.mark.parametrize("stretch", [1 << 14, 3])
def test_equals_a_search_of_all_edits(spark, monkeypatch, stretch):
    monkeypatch.setattr(cr, "STRETCH_TURNS", stretch)
    draw = random.Random(11)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Hi.", "Why?", "So", "  ", None, "Yes!\n", "ß"]
    rows = [(conv, turn, draw.choices(roles, [8, 8, 2, 1, 1, 1])[0], draw.choice(texts[:draw.randrange(1, 8)]))
            for conv in range(150) for turn in range(draw.randrange(1, 12))]
    reports, repaired = repair(spark, rows)
    for conv in range(150):
        turns = [r[2:] for r in rows if r[0] == conv]
        cost, letters, out = cheapest(turns)
        r = reports[conv]
        assert (r.cost, r.audit, repaired.get(conv, [])) == (cost, letters, out)
        marks = faults(turns)
        assert [r.blank, r.duplicate, r.truncated] == [marks.count(m) for m in ("blank", "duplicate", "truncated")]
        pairs = [(a[0] or "")[:1] + (b[0] or "")[:1] for a, b in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_odd_turn_numbers(spark):
    rows = [(1, 9, "assistant", "B."), (1, None, "user", "A."), (1, 5, "user", "A."), (None, 0, "user", "A."),
            (2, None, "assistant", "B."), (3, 4, "user", "A."), (3, 4, "user", "A.")]
    reports, repaired = repair(spark, rows)
    assert {c: (r.gaps, r.duplicate, r.audit) for c, r in reports.items()} == {
        1: (3, 1, "KDK"), None: (0, 0, "KI"), 2: (0, 0, "IK"), 3: (0, 1, "KDI")}
    assert repaired[1] == ["user:A.", "assistant:B."]


def test_long_conversation_and_text(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(40_000)]
    rows[100] = (1, 100, "user", "." * 1_000_000)
    reports, repaired = repair(spark, rows)
    assert reports[1].audit == "K" * 40_000 and len(repaired[1]) == 40_000


def test_empty_table(spark):
    assert repair(spark, []) == ({}, {})
