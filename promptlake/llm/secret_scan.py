"""Find credentials in texts: a wide pattern for candidates, a random forest against false alarms.

The pattern takes every value assigned to a credential word, every private key
block and every long run of key-like characters, which also matches settings,
card numbers, identifiers and shouted words.  A random forest trained on
findings that people have labelled tells these from real secrets by the
candidate's length and characters, by how much of it is made of dictionary
words, and by the words and the path around it.  The dictionary is counted
from the scanned texts themselves.

Everything runs as DataFrame expressions and Spark's own random forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.llm.columns import text_or_empty
from promptlake.runtime import fresh_dir, write_and_read

# Words near a value that speak for a credential, and words that speak for a made-up example.
SECRET_WORDS = "key|token|secret|pass(?:word|wd|phrase|code)?|pwd|auth|credential|bearer|login"
EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder|test|fixture|docs?"

# A run of at least 12 key characters that has a digit, turns from small letters to capitals twice, or has at least
# 16 capitals in a row.
KEY_CHARACTERS = "A-Za-z0-9+/_-"
KEY_RUN = rf"(?<![{KEY_CHARACTERS}])(?=[A-Za-z+/_-]*[0-9]|[A-Z]{{16}}|(?:[A-Za-z+/_-]*?[a-z][A-Z]){{2}})[{KEY_CHARACTERS}]{{12,}}"
# A block ends at the next five dashes, so a beginning without an end costs no search through the rest of the text.
KEY_BLOCK = r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*-----"
# A name with a credential word in it and the sign that assigns to it.  The sign is looked for first, as few words have one.
_SIGN = r"[\"'\])]*+[ \t]*+(?::=|=>|==?|:)"
_NAME = rf"(?<![\w.-])(?=[\w.-]++{_SIGN})(?=[\w.-]*?(?i:{SECRET_WORDS}))[\w.-]++{_SIGN}"
ASSIGNMENT = rf"{_NAME}[ \t]*+(?i:(?:bearer|basic|token)[ \t]++)?+[\"'`]?+"
# A quoted value ends at its quote or line, another one at white space, without the punctuation before that.
# An assignment within the value is a candidate of its own.
_UNESCAPED = r"(?<!(?<!\\)\\)"
ASSIGNED = (ASSIGNMENT + "(?:" + "|".join(rf"(?<={q})[^\n{q}][^\n]*?(?={_UNESCAPED}{q}|\n|\z)" for q in "\"'`")
            + rf"|(?<![\"'`])(?![^\w\s]*+{_NAME})\S*[^\s,;.:)\]}}>\"'`])")
CANDIDATE = f"(?:{ASSIGNED}|{KEY_BLOCK}|{KEY_RUN})"
CONTEXT_CHARS = 40
# A letter run is a dictionary word if it stands alone this often in a million words, so the size of the corpus does
# not matter.  Fewer than DICTIONARY_COUNT cases are too few to tell a rate by.
DICTIONARY_PER_MILLION = 5
DICTIONARY_COUNT = 20
# Lengths that are added up one by one; see _running_sum.
SUM_BLOCK = 256
# Labelled findings the forest learns from at most, picked by a hash.
TRAINING_ROWS = 50_000
TREES = 40
DEPTH = 8


def _running_sum(values: Column) -> Column:
    """The running sum of an array of integers, in blocks, as appending copies the array each time."""
    def within(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"), lambda done, x: F.array_append(
            done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x))

    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(SUM_BLOCK))
    blocks = F.transform(starts, lambda start: within(F.slice(values, start + 1, SUM_BLOCK)))
    ends = within(F.transform(blocks, lambda block: F.coalesce(F.try_element_at(block, F.lit(-1)), F.lit(0))))
    return F.flatten(F.zip_with(blocks, ends, lambda block, end: F.transform(
        block, lambda x: x + end - F.element_at(block, -1))))


def find_candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """(id, start, candidate, before, after, path) of every candidate; `start` counts characters from 1."""
    # Each piece runs from the end of the last match to the end of the next one; the last piece is the rest.
    pieces = F.regexp_extract_all(text_or_empty(F.col(text_col)), F.lit(rf"(?s)\G.*?(?:{CANDIDATE}|\z)"), F.lit(0))
    following = F.transform(F.slice("pieces", 2, F.greatest(F.size("pieces"), F.lit(1))),
                            lambda piece: F.substring(piece, 1, CONTEXT_CHARS))
    # Most texts hold no candidate; a plain search passes over them quickly.
    found = (docs.where(F.col(text_col).rlike(CANDIDATE)).select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), pieces.alias("pieces"))
             .select("id", "path", F.inline(F.arrays_zip(
                 F.col("pieces").alias("piece"), _running_sum(F.transform("pieces", F.length)).alias("end"),
                 following.alias("after"))))
             .withColumn("candidate", F.regexp_replace(F.regexp_extract("piece", rf"{CANDIDATE}\z", 0), rf"\A{ASSIGNMENT}", ""))
             .where("candidate <> ''"))
    size = F.length("candidate")
    before = F.right(F.substring(F.col("piece"), F.lit(1), F.length("piece") - size), F.lit(CONTEXT_CHARS))
    return found.select("id", (F.col("end") - size + 1).alias("start"), "candidate", before.alias("before"),
                        F.coalesce("after", F.lit("")).alias("after"), "path")


def count_dictionary(docs: DataFrame, text_col: str, per_million: float = DICTIONARY_PER_MILLION) -> DataFrame:
    """(word) of every lower-cased run of 3 to 20 letters that is at least `per_million` in a million of such words."""
    words = F.explode(F.split(F.lower(text_or_empty(F.col(text_col))), r"[^\p{L}\p{N}]+"))
    counts = write_and_read(docs.select(words.alias("word")).where(F.length("word").between(3, 20))
                            .groupBy("word").count(), fresh_dir(docs.sparkSession, "word_counts"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= max(DICTIONARY_COUNT, per_million * total / 1e6)).select("word")


def describe_candidates(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """`candidates` with one column per feature, and `features`, their names."""
    text, near = F.col("candidate"), F.lower(F.concat_ws(" ", "before", "after"))
    # Strings repeat, so each is looked up once.
    runs = (candidates.select("candidate").distinct()
            .select("candidate", F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), F.lit(0))).alias("word")))
    covered = runs.join(dictionary, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("_covered"))
    size = F.length(text).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    path = F.lower(F.coalesce("path", F.lit("")))
    return candidates.join(covered, "candidate", "left").withColumns({
        "f_length": size,
        "f_digits": share("[0-9]"), "f_capitals": share("[A-Z]"), "f_hexadecimal": share("[0-9a-f]"),
        "f_changes": share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "f_pairs": F.size(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 1),
                                                       lambda i: F.substring(text, i, F.lit(2))))) / size,
        "f_dictionary": F.coalesce("_covered", F.lit(0)) / size,
        "f_assigned": F.col("before").rlike(r"[=:]\s*[\"']?\z").cast("double"),
        "f_secret_word": F.lower("before").rlike(rf"(?:{SECRET_WORDS})[\w.-]*\W*\z").cast("double"),
        "f_example_word": near.rlike(rf"\b(?:{EXAMPLE_WORDS})\b").cast("double"),
        "f_path_depth": F.regexp_count(path, F.lit("/")).cast("double"),
        "f_example_path": path.rlike(rf"\b(?:{EXAMPLE_WORDS})").cast("double"),
    }).drop("_covered")


def scan_secrets(docs: DataFrame, id_col: str, text_col: str, path_col: str, findings: DataFrame, *,
                 training_rows: int = TRAINING_ROWS, min_probability: float = 0.5) -> DataFrame:
    """(id_col, start, secret, probability) of every candidate that the forest takes for a secret.

    `findings` are labelled candidates of the same table: `id_col`, `start`
    (characters from 1) and `label`, 1 for a secret and 0 for a false alarm.
    Labels that match no candidate are passed over.  Without any labels every
    candidate is reported, with a null probability.

    Null and empty texts hold nothing.  Null paths count as empty.  Rows that
    repeat are scanned and reported each time.  An empty table gives an
    empty result.  Only the named columns are read, so others cannot clash.
    """
    candidates = write_and_read(find_candidates(docs, id_col, text_col, path_col),
                                fresh_dir(docs.sparkSession, "candidates"))
    return judge_candidates(candidates, count_dictionary(docs, text_col), findings, id_col,
                            training_rows=training_rows, min_probability=min_probability)


def judge_candidates(candidates: DataFrame, dictionary: DataFrame, findings: DataFrame, id_col: str, *,
                     training_rows: int = TRAINING_ROWS, min_probability: float = 0.5) -> DataFrame:
    """The result of ``scan_secrets`` from stored `candidates`, for callers that label some of them first."""
    spark = candidates.sparkSession
    described = write_and_read(describe_candidates(candidates, dictionary), fresh_dir(spark, "candidate_features"))
    labels = findings.select(F.col(id_col).alias("id"), "start", F.col("label").cast("double").alias("label"))
    known = write_and_read(described.join(labels.where("label IN (0, 1)").distinct(), ["id", "start"])
                           .orderBy(F.xxhash64("id", "start"), "id", "start").limit(training_rows),
                           fresh_dir(spark, "labelled_candidates"))
    found = [F.col("id").alias(id_col), "start", F.col("candidate").alias("secret")]
    if not known.take(1):
        return described.select(*found, F.lit(None).cast("double").alias("probability"))
    assemble = VectorAssembler(inputCols=[c for c in described.columns if c.startswith("f_")], outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11, labelCol="label")
    model = forest.fit(assemble.transform(known))
    # With a single class among the labels the model still has one probability per class from 0 up.
    probability = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return (model.transform(assemble.transform(described)).withColumn("probability", probability)
            .where(F.col("probability") >= min_probability).select(*found, "probability"))
