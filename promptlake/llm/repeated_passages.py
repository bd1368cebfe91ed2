"""Remove passages that repeat across documents, by sliding spans of sentences.

A span is a run of consecutive sentences, as many as it takes to reach a minimum
number of words, so that chance repeats of short phrases don't count.  One long
sentence can be a span.  The hashes of all spans of the corpus are joined.  The
first occurrence of a span stays; of every other occurrence, all sentences are
removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlake.llm.columns import text_or_empty, unused_names
from promptlake.runtime import fresh_dir, write_and_read

MIN_SENTENCES = 1
MIN_WORDS = 20
BATCH_SPANS = 1 << 16

# A sentence ends after closing punctuation followed by white space, after a full-width mark, or at a line break.
# Runs of marks are taken whole, so the time stays in proportion to the text.
_SENTENCE = re.compile(r"""(?:[^\n.!?。！？｡]++|[.!?]++(?![。！？｡]|["')\]]*+\s))*+
    (?:[.!?]*+[。！？｡][.!?。！？｡]*+["')\]」』”’）]*+|[.!?]++["')\]]*+|\n|$)\s*+""", re.VERBOSE)
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters: no spaces part their words, of about two letters each.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
UNSPACED_WORD = 2


def split_sentences(text: str) -> list[str]:
    """The sentences of a text with the white space that follows them; joined, they are the text."""
    return [match.group() for match in _SENTENCE.finditer(text) if match.group()]


def count_words(sentence: str, words: list[str]) -> int:
    """The size of a sentence in words, where `words` are its parts between spaces."""
    return len(words) if sentence.isascii() else max(len(words), len(_UNSPACED.findall(sentence)) // UNSPACED_WORD)


def spans(sentences: list[str], min_sentences: int, min_words: int) -> list[tuple[int, int, int]]:
    """(first sentence, sentences, hash) of every span.

    Spans are the shortest long enough run from every sentence on and the
    shortest one up to every sentence, so they cover a passage to both its ends.
    White space within a span does not matter for its hash.
    """
    plain = [sentence.split() for sentence in sentences]
    joined = " ".join(" ".join(words) for words in plain if words)
    words = list(accumulate(map(count_words, sentences, plain), initial=0))
    begins = list(accumulate((sum(map(len, w)) + len(w) for w in plain), initial=0))
    runs, first, end = set(), 0, 0
    for start in range(len(sentences) - min_sentences + 1):
        end = max(end, start + min_sentences)
        while end < len(sentences) and words[end] - words[start] < min_words:
            end += 1
        if words[end] - words[start] < min_words:
            break
        runs.add((start, end))
    for stop in range(min_sentences, len(sentences) + 1):
        while first + 1 <= stop - min_sentences and words[stop] - words[first + 1] >= min_words:
            first += 1
        if words[stop] - words[first] >= min_words:
            runs.add((first, stop))
    return [(start, end - start, xxhash.xxh64_intdigest(joined[begins[start]:begins[end] - 1]) - (1 << 63))
            for start, end in sorted(runs)]


def remove_repeated_passages(docs: DataFrame, id_col: str, text_col: str, *, min_sentences: int = MIN_SENTENCES,
                             min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with repeated passages cut out of `text_col`.

    Adds `removed_sentences`, how many sentences went, replacing an input
    column of that name.  The first occurrence of a passage is the one in the
    document with the smallest id, and there the earliest.  A text in which
    nothing repeats is unchanged, as are null, empty and short texts.  An
    exact copy of an earlier document loses everything that spans cover.
    Rows that share an id and the text count as one document.  A null id comes after all
    others, and among rows without ids any one keeps a passage.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    docs = docs.drop("removed_sentences")
    row, cuts, result = unused_names(docs, "row", "cuts", "result")
    # Ids can repeat, so a row is known by its id and its text.
    docs_row = F.xxhash64(F.col(id_col), F.col(text_col))
    id_type = docs.schema[id_col].dataType.simpleString()

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], [], []]
            for number, text in enumerate(batch.column(2).to_pylist()):
                seen: set[int] = set()
                for first, count, digest in spans(split_sentences(text), min_sentences, min_words):
                    for column, value in zip(columns, (number, first, count, digest, digest in seen)):
                        column.append(value)
                    seen.add(digest)
                if len(columns[0]) >= BATCH_SPANS:
                    yield spans_of(batch, columns)
                    columns = [[], [], [], [], []]
            if columns[0]:
                yield spans_of(batch, columns)

    def spans_of(batch: pa.RecordBatch, columns: list[list]) -> pa.RecordBatch:
        rows = pa.array(columns[0], pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(columns[1], pa.int32()),
             pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.bool_())],
            ["id", "row", "first", "count", "span", "again"])

    texts = docs.select(F.col(id_col).alias("id"), docs_row.alias("row"), text_or_empty(F.col(text_col)).alias("text"))
    found = write_and_read(
        texts.mapInArrow(hash_spans, f"id {id_type}, row long, first int, count int, span long, again boolean"),
        fresh_dir(spark, "passage_spans"))
    # Where no row of a span has an id, the row with the least hash owns it.
    owner = F.coalesce(F.min_by("row", "id"), F.min("row"))
    repeated = (found.groupBy("span").agg(owner.alias("owner"), F.count(F.lit(1)).alias("times"))
                .where("times > 1").select("span", "owner"))
    # Read back from a table, this side gets a shuffle of its own, and Spark can split a hot span in the join.
    repeated = write_and_read(repeated, fresh_dir(spark, "repeated_spans"))
    later = found.join(repeated, "span").where(F.col("again") | (F.col("row") != F.col("owner")))
    # A document's cuts are bounded by its own number of sentences, repeated rows giving equal ones.
    cut = (later.select("row", "first", "count").distinct().groupBy(F.col("row").alias(row))
           .agg(F.collect_list(F.struct("first", "count")).alias(cuts)))

    @F.arrow_udf("text string, removed int")
    def without_cuts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans_to_cut in batches:
            kept, removed = [], []
            for text, cut_list in zip(texts.to_pylist(), spans_to_cut.to_pylist()):
                gone: set[int] = set()
                if cut_list:
                    for span in cut_list:
                        gone.update(range(span["first"], span["first"] + span["count"]))
                    text = "".join(s for i, s in enumerate(split_sentences(text)) if i not in gone)
                kept.append(text)
                removed.append(len(gone))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int32())],
                                             ["text", "removed"])

    cleaned = (docs.withColumn(row, docs_row).join(cut, row, "left")
               .withColumn(result, without_cuts(F.col(text_col), F.col(cuts))))
    return cleaned.select(*(F.col(f"{result}.text").alias(c) if c == text_col else F.col(c) for c in docs.columns),
                          F.col(f"{result}.removed").alias("removed_sentences"))
