"""Column expressions for prompt text: lengths, cleaning, flags and input texts.

Every function maps Columns to a Column and stays inside Spark's JVM
expression engine, so it runs inside whole-stage code generation and needs
no Python worker.  Null text is treated as the empty string throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() and str.isspace() see it: 29 code points.
# Java's \s matches only six of them, so the class is spelled out.
WHITESPACE_CLASS = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}"
)
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"
WORD_RUN = f"[^{WHITESPACE_CLASS}]+"
EDGE_WHITESPACE = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"

# Informal words that mark a casual title, matched as whole words.
INFORMAL_WORDS = ["idk", "wats", "pls", "wut", "im", "cuz", "tho", "gimme", "abt", "lol"]
INFORMAL_PATTERN = (
    r"(^|[^\p{L}\p{N}_])(" + "|".join(INFORMAL_WORDS) + r")($|[^\p{L}\p{N}_])"
)

# Share of upper-case letters above which a title counts as written in capitals.
ALL_CAPS_SHARE = 0.7
# Titles of at most this many words count as very short.
VERY_SHORT_WORDS = 4
# Tags kept in the context input text.
MAX_INPUT_TAGS = 4

PLACEHOLDER_PATTERN = r"\{\{([^{}]*)\}\}"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: Column | str) -> Column:
    """The value as a string, with null replaced by ""."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def char_count(c: Column | str) -> Column:
    """Code points in the raw value; null gives 0."""
    return F.length(text_or_empty(c)).cast("bigint")


def word_count(c: Column | str) -> Column:
    """Maximal runs of non-white-space; null or blank gives 0."""
    return F.regexp_count(text_or_empty(c), F.lit(WORD_RUN)).cast("bigint")


def list_length(c: Column | str) -> Column:
    """Elements of an array, null elements included; a null array gives 0."""
    return F.coalesce(F.array_size(_col(c)), F.lit(0)).cast("bigint")


def collapse_whitespace(c: Column | str) -> Column:
    """Every white-space run becomes one space and both ends are trimmed."""
    return F.trim(F.regexp_replace(text_or_empty(c), WHITESPACE_RUN, " "))


def clean_text(c: Column | str) -> Column:
    """Null to "", white-space runs to one space, ends trimmed.

    Case, punctuation, spelling and placeholders are kept on purpose: the
    encoder sees the prompt as its author wrote it.
    """
    return collapse_whitespace(c)


def normalize_query(c: Column | str) -> Column:
    """Search text compared without regard to case or spacing."""
    return F.lower(collapse_whitespace(c))


def normalize_label(c: Column | str) -> Column:
    """A filter value or label trimmed of white space and lowercased; null stays null."""
    return F.lower(F.regexp_replace(_col(c).cast("string"), EDGE_WHITESPACE, ""))


def flag_very_short(c: Column | str, threshold: int = VERY_SHORT_WORDS) -> Column:
    """True for at most `threshold` words, so true for empty or null text."""
    return word_count(c) <= F.lit(threshold)


def flag_all_caps(c: Column | str, share: float = ALL_CAPS_SHARE) -> Column:
    """True when strictly more than `share` of the letters are upper case.

    The denominator is letters, not characters; text without letters is false.
    """
    t = text_or_empty(c)
    letters = F.regexp_count(t, F.lit(r"\p{L}"))
    upper = F.regexp_count(t, F.lit(r"\p{Lu}"))
    return F.coalesce(F.try_divide(upper, letters) > F.lit(share), F.lit(False))


def flag_informal(c: Column | str) -> Column:
    """True when the lowercased text holds one of the informal words as a whole word."""
    return F.lower(text_or_empty(c)).rlike(INFORMAL_PATTERN)


def format_tags(c: Column | str, max_tags: int = MAX_INPUT_TAGS) -> Column:
    """Clean each tag, drop empty ones, then keep the first `max_tags`, joined by ", "."""
    cleaned = F.filter(F.transform(_col(c), lambda t: clean_text(t)), lambda t: t != F.lit(""))
    return F.coalesce(F.array_join(F.slice(cleaned, 1, max_tags), ", "), F.lit(""))


def input_content_only(content: Column | str) -> Column:
    """Configuration A: the cleaned content alone."""
    return clean_text(content)


def input_with_context(
    title: Column | str,
    category: Column | str,
    subcategory: Column | str,
    tags: Column | str,
    content: Column | str,
) -> Column:
    """Configuration B: labelled lines for title, category, subcategory, tags, content.

    A line whose value is empty is left out entirely.
    """
    parts = [
        ("Title: ", clean_text(title)),
        ("Category: ", clean_text(category)),
        ("Subcategory: ", clean_text(subcategory)),
        ("Tags: ", format_tags(tags)),
        ("Content: ", clean_text(content)),
    ]
    lines = [F.when(v != F.lit(""), F.concat(F.lit(label), v)) for label, v in parts]
    return F.concat_ws("\n", *lines)


def text_preview(c: Column | str, n: int) -> Column:
    """First n code points, no ellipsis; null stays null."""
    return F.substring(_col(c), 1, n)


def trim_whitespace(c: Column | str) -> Column:
    """Remove white space at both ends; null stays null."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def extract_placeholders(c: Column | str) -> Column:
    """Distinct names written as {{name}} in the text, in order of first appearance.

    The text between the braces may hold no brace and must not be blank; the
    name is trimmed of white space, case kept.  Single braces do not count.
    """
    found = F.regexp_extract_all(text_or_empty(c), F.lit(PLACEHOLDER_PATTERN), 1)
    names = F.filter(F.transform(found, lambda s: trim_whitespace(s)), lambda s: s != F.lit(""))
    return F.array_distinct(names)


def tokens(c: Column | str) -> Column:
    """Lowercased maximal runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text_or_empty(c)), F.lit(TOKEN_PATTERN), 0)
