"""One JSON array file read in parts gives the rows that a whole-file parser gives."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from promptlake.sources.json_array import read_json_array

SCHEMA = T.StructType().add("id", "string").add("text", "string").add("n", "long").add("tags", T.ArrayType(T.StringType()))
ROWS = [{"id": f"{i}", "text": text, "n": i, "tags": tags} for i, (text, tags) in enumerate([
    ('a "quoted" } brace', ["}", None, '"']), ("back\\slash\\", []), ("\\\"}{[]", None), ("line\nbreak\r\n", ["{"]), ("", [""]),
    (None, ["]"]), ("},{", ["x"]), ("ß 漢字 \U0001F600", ["é"]), ("] }]", []), ("}" * 50, ["\\"])] * 3)] + [{"id": "absent"}]


def parsed(df):
    return sorted(json.dumps(r.asDict(), sort_keys=True) for r in df.collect())


@pytest.mark.parametrize("indent,ascii_only", [(None, True), (None, False), (3, False)])
@pytest.mark.parametrize("part_bytes", [7, 100, 1000, None])
def test_layout_and_parts_do_not_matter(spark, tmp_path, indent, ascii_only, part_bytes):
    path = tmp_path / "array.json"
    path.write_text(json.dumps(ROWS, indent=indent, ensure_ascii=ascii_only), encoding="utf-8")
    expected = sorted(json.dumps({f: r.get(f) for f in SCHEMA.names}, sort_keys=True) for r in ROWS)
    assert parsed(read_json_array(spark, str(path), SCHEMA, part_bytes)) == expected


@pytest.mark.parametrize("content", ["[]", " [\n] \n"])
def test_empty_array(spark, tmp_path, content):
    (tmp_path / "array.json").write_text(content)
    assert read_json_array(spark, str(tmp_path / "array.json"), SCHEMA).collect() == []


@pytest.mark.parametrize("cut", [1, 2, 5, 30, 200])
def test_file_that_ends_early_fails(spark, tmp_path, cut):
    (tmp_path / "array.json").write_text(json.dumps(ROWS)[:-cut])
    with pytest.raises(ValueError):
        read_json_array(spark, str(tmp_path / "array.json"), SCHEMA, 300)
