"""Export lines: declared types only, dirty lines set aside, redeliveries counted once."""

from __future__ import annotations

from promptlake.sources.exports import parse_export_lines

# Made-up export lines for the test, dirty on purpose.
GOOD = ('{"id": "pk_00001", "version": 2, "views": 10, "title": "caf\\u00e9 ok", "tags": ["a", null], '
        '"has_placeholders": true, "placeholders": [], "extra": 1}')
LINES = [
    ("f1", 0, GOOD),
    ("f1", 0, GOOD),
    ("f1", 1, '{"id": "pk_00002", "views": "12", "tags": "a,b", "likes": 1.5, "placeholders": [1, 2]}'),
    ("f1", 2, '{"id": "pk_00003", "title": "trunc'),
    ("f1", 3, ""),
    ("f2", 0, '["not", "an", "object"]'),
    ("f2", 1, '{"title": "no id"}'),
    ("f2", 2, '{"id": 7}'),
]


def test_parse_export_lines(spark):
    lines = spark.createDataFrame(LINES, "export_file string, line_no bigint, line string")
    records, quarantine = parse_export_lines(lines)
    got = {r.id: r for r in records.collect()}
    assert set(got) == {"pk_00001", "pk_00002"}
    one = got["pk_00001"]
    assert (one.version, one.views, one.title, one.tags, one.has_placeholders, one.placeholders) == (
        2, 10, "café ok", ["a", None], True, [])
    two = got["pk_00002"]
    assert (two.views, two.tags, two.likes, two.placeholders, two.version) == (None, None, None, None, None)
    bad = sorted((r.export_file, r.line_no) for r in quarantine.collect())
    assert bad == [("f1", 2), ("f1", 3), ("f2", 0), ("f2", 1), ("f2", 2)]


def test_text_around_the_json_value_makes_a_line_unreadable(spark):
    # Made-up broken lines.
    lines = ['{"id":"a"}', ' {"id":"b"} ', '{"id":"c"} trailing', '{"id":"d"}{"id":"e"}', '{"id":"f"},{"id":"g"}',
             '{"id":"h"}} x', '{"id":"i"}] x', '{"id":"j"},"k":1', "", "[1]"]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "export_file string, line_no long, line string")
    records, quarantine = parse_export_lines(table)
    assert {r.id for r in records.collect()} == {"a", "b"}
    assert quarantine.count() == 8
