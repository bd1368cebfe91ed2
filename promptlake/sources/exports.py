"""Parsing of JSON Lines export files into typed prompt records.

Every line is parsed once into Spark's VARIANT type, and each declared field is
taken only when its JSON type is the declared one: a string for text fields, an
integer for counts, a boolean for the flag and an array of strings for lists.
Anything else becomes null, instead of being coerced ("12" is not a count).
Lines that are empty, truncated, not an object, or lack a string id go to the
quarantine with their raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.sources.corpus import PROMPT_FIELDS

_JSON_TYPES = {
    "string": ["STRING"],
    "bigint": ["BIGINT", "INT", "SMALLINT", "TINYINT"],
    "boolean": ["BOOLEAN"],
    "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
}

LINE_KEYS = ["export_file", "line_no"]


def _field(v: Column, name: str, sql_type: str) -> Column:
    path = f"$.{name}"
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    typed = F.try_variant_get(v, path, sql_type)
    return F.when(kind.isin(*_JSON_TYPES[sql_type]), typed).alias(name)


def _whole_line(line: str) -> Column:
    """The one JSON value that a whole line holds, else null.

    The parser stops after the first value and ignores what follows.  What
    follows breaks at least one of two frames around the line: an object
    whose last field it hides, or a list to which it adds an element.
    """
    framed = F.try_parse_json(F.concat(F.lit('{"line":'), F.col(line), F.lit(',"end":1}')))
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit("]")))
    whole = F.try_variant_get(framed, "$.end", "int").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (records, quarantine).

    `lines` has export_file, line_no and line.  A line delivered more than once
    (same file and number) counts once.  Records carry export_file, line_no and
    the 20 declared fields; the quarantine carries export_file, line_no, line
    and the reason.
    """
    distinct_lines = lines.select(*LINE_KEYS, "line").dropDuplicates(LINE_KEYS)
    parsed = distinct_lines.withColumn("_v", _whole_line("line"))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    fields = [_field(v, name, t.simpleString()) for name, t in PROMPT_FIELDS]
    typed = parsed.select(*LINE_KEYS, "line", is_object.alias("_is_object"), *fields)
    readable = F.col("_is_object") & F.col("id").isNotNull()
    records = typed.where(readable).drop("line", "_is_object")
    reason = (
        F.when(F.col("_is_object").isNull() | ~F.col("_is_object"), F.lit("not_a_json_object"))
        .otherwise(F.lit("no_string_id"))
    )
    quarantine = typed.where(~readable).select(*LINE_KEYS, "line", reason.alias("reason"))
    return records, quarantine
