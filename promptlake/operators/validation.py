"""Field dictionary rules for prompt records, and placeholder and timestamp checks.

Each rule is a boolean Column that is true when a record breaks it, so one
``agg`` counts every rule in a single pass and one ``filter`` over an array
of rule names lists the broken rules of each record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.functions import text as tx
from promptlake.functions.timestamps import parse_iso_utc
from promptlake.sources.corpus import COUNT_COLUMNS

# The allowed difficulty levels, exact case.
DIFFICULTY_LEVELS = ["beginner", "intermediate", "advanced", "expert"]
# Patterns end in \z, since $ also matches before a final line break.
# Lowercase words joined by single hyphens: the form of categories and subcategories.
LABEL_PATTERN = r"^[a-z0-9]+(-[a-z0-9]+)*\z"
# pk_ and at least five ASCII digits.
ID_PATTERN = r"^pk_[0-9]{5,}\z"
# Two lowercase ASCII letters (ISO 639-1).
LANGUAGE_PATTERN = r"^[a-z]{2}\z"
MIN_TAGS, MAX_TAGS = 2, 8


def _breaks_pattern(c: str, pattern: str) -> Column:
    return F.coalesce(~F.col(c).rlike(pattern), F.lit(True))


def record_rules() -> dict[str, Column]:
    """Per-record rules in their report order; each Column is true when broken."""
    n_tags = F.size(F.col("tags"))
    declared_flag = F.coalesce(F.array_size(F.col("placeholders")), F.lit(0)) > 0
    return {
        "id_format": _breaks_pattern("id", ID_PATTERN),
        "created_at_iso": parse_iso_utc("created_at").isNull(),
        "category_format": _breaks_pattern("category", LABEL_PATTERN),
        "subcategory_format": _breaks_pattern("subcategory", LABEL_PATTERN),
        "tags_count": F.col("tags").isNull() | (n_tags < MIN_TAGS) | (n_tags > MAX_TAGS),
        "tags_lowercase": F.coalesce(
            F.exists("tags", lambda t: t.isNull() | (t != F.lower(tx.trim_whitespace(t)))), F.lit(False)
        ),
        "placeholders_consistent": F.coalesce(F.col("has_placeholders") != declared_flag, F.lit(True)),
        "difficulty_value": F.coalesce(~F.col("difficulty").isin(DIFFICULTY_LEVELS), F.lit(True)),
        "language_code": _breaks_pattern("language", LANGUAGE_PATTERN),
        "counts_nonnegative": F.exists(
            F.array(*[F.col(c) for c in COUNT_COLUMNS]), lambda x: x.isNull() | (x < 0)
        ),
    }


def validate_corpus(df: DataFrame) -> DataFrame:
    """Violations per dictionary rule over all rows, with id_unique as rows minus distinct ids."""
    rules = record_rules()
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("id").alias("_ids"),
        *[F.count_if(v).alias(k) for k, v in rules.items()],
    )
    names = ["id_format", "id_unique", *list(rules)[1:]]
    entries = [
        F.struct(F.lit(n).alias("rule"),
                 ((F.col("_rows") - F.col("_ids")) if n == "id_unique" else F.col(n)).cast("bigint").alias("violations"))
        for n in names
    ]
    return wide.select(F.inline(F.array(*entries)))


def failed_rules(df: DataFrame) -> DataFrame:
    """Each record with ``failed_rules`` (broken rule names in rule order) and ``valid``."""
    rules = record_rules()
    names = F.array(*[F.when(v, F.lit(k)) for k, v in rules.items()])
    broken = F.filter(names, lambda x: x.isNotNull())
    return df.withColumn("failed_rules", broken).withColumn("valid", F.size("failed_rules") == 0)


# Columns that a repair may change, in output order.
REPAIRED_COLUMNS = ["created_at", "category", "subcategory", "tags", "has_placeholders", "placeholders",
                    "difficulty", "language"]
_SPACED_TIMESTAMP = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"
_LABEL_SEPARATORS = f"[{tx.WHITESPACE_CLASS}_-]+"


def repair_records(df: DataFrame) -> DataFrame:
    """Records with the values that miss the dictionary's form only by case, spacing or separators put right.

    ``repaired`` names the changed columns.  Placeholders are taken from the
    content where the declared names differ from those written there.  A
    valid record stays valid, and repairing twice changes nothing more.
    """
    found = tx.extract_placeholders("content")
    declared = F.sort_array(F.array_distinct("placeholders"))
    new = {
        "created_at": F.regexp_replace("created_at", _SPACED_TIMESTAMP, "$1T$2Z"),
        "category": F.regexp_replace(tx.normalize_label("category"), _LABEL_SEPARATORS, "-"),
        "subcategory": F.regexp_replace(tx.normalize_label("subcategory"), _LABEL_SEPARATORS, "-"),
        "tags": F.array_compact(F.transform("tags", lambda t: tx.normalize_label(t))),
        "has_placeholders": F.size(found) > 0,
        "placeholders": F.when(declared.eqNullSafe(F.sort_array(found)), F.col("placeholders")).otherwise(found),
        "difficulty": tx.normalize_label("difficulty"),
        "language": tx.normalize_label("language"),
    }
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(new[c]), F.lit(c)) for c in REPAIRED_COLUMNS])
    return df.select(*[new.get(c, F.col(c)).alias(c) for c in df.columns], F.array_compact(changed).alias("repaired"))


def placeholder_consistency(latest: DataFrame) -> DataFrame:
    """Records whose declared placeholders disagree with the ones written in the content."""
    found = tx.extract_placeholders("content")
    declared = F.array_distinct(F.filter(F.coalesce(F.col("placeholders"), F.array()), lambda x: x.isNotNull()))
    checked = latest.select(
        "id", "has_placeholders",
        F.coalesce(F.col("has_placeholders") != (F.size(found) > 0), F.lit(True)).alias("flag_mismatch"),
        F.array_sort(F.array_except(found, declared)).alias("missing_declared"),
        F.array_sort(F.array_except(declared, found)).alias("extra_declared"),
    )
    return checked.where(
        F.col("flag_mismatch") | (F.size("missing_declared") > 0) | (F.size("extra_declared") > 0)
    )


def extract_placeholders(latest: DataFrame) -> DataFrame:
    """Placeholder names written as {{name}} in each record's content."""
    return latest.select("id", tx.extract_placeholders("content").alias("found")).withColumn(
        "n_found", F.size("found").cast("bigint")
    )


def parse_created_at(latest: DataFrame) -> DataFrame:
    """Publication instants; iso_ok is false for anything but ISO 8601 UTC."""
    ts = parse_iso_utc("created_at")
    return latest.select("id", "created_at", ts.alias("created_ts"), ts.isNotNull().alias("iso_ok"))
