"""Benchmark passages in a training corpus, found through a positional inverted index.

The corpus is indexed in shards.  A shard holds some hundred thousand
consecutive words and lists, for every word, the positions where it stands.
Shards are rows of a table, so the index is written once and serves every
later benchmark.

A phrase is looked up in each shard from its rarest word.  Every position of
that word, less its offset in the phrase, is a place where the phrase may
start.  The lists of the other words, rarest first, are shifted alike and
intersected with those places, so most phrases are settled after one or two
short lists.  With `slop` above zero a word may stand that far from its exact
place beside the rarest word, which finds near matches too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptlake.llm.columns import text_or_empty
from promptlake.runtime import fresh_dir, session_setting, write_and_read

# Everything in ASCII that is neither digit nor letter separates words; upper-case letters are lower-cased first.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10
# Text of one shard, except that a document is never divided.
SHARD_BYTES = 1 << 21
# Shards that a task holds at once while it writes or reads the index.
SHARDS_AT_ONCE = 4
# Phrases sent to the executors at once (80 bytes each), and possible places checked at once in a task.
PHRASES_PER_BLOCK = 1 << 17
PLACES_PER_STEP = 1 << 21
INDEX_SCHEMA = ("shard long, ids array<{id}>, first array<int>, terms array<long>, bounds array<int>, "
                "positions array<int>")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of `texts` in order, and how many words each text has."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    flat, owner = pc.list_flatten(words), pc.list_parent_indices(words)
    real = pc.not_equal(flat, "")
    encoded = flat.filter(real).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in encoded.dictionary.to_pylist()], np.uint64).view(np.int64)
    counts = np.bincount(owner.filter(real).to_numpy(), minlength=len(texts))
    return hashes[encoded.indices.to_numpy()], counts


def _shards(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts of about SHARD_BYTES together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SHARD_BYTES, "right")))
        yield slice(start, stop)
        start = stop


def index_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The written index of `docs`: one row per shard with its documents, words and positions.

    Null counts as a text without words.  Repeated rows are documents of their own.
    """
    spark = docs.sparkSession

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _shards(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                hashes, counts = word_hashes(rows["text"])
                order = np.argsort(hashes, kind="stable").astype(np.int32)
                terms, bounds = np.unique(hashes[order], return_index=True)
                first = np.concatenate([[0], np.cumsum(counts)])
                bounds = np.append(bounds, len(order))
                yield pa.RecordBatch.from_arrays([
                    rows["shard"].slice(0, 1), _one_list(rows["id"]), _one_list(pa.array(first, pa.int32())),
                    _one_list(pa.array(terms)), _one_list(pa.array(bounds, pa.int32())), _one_list(pa.array(order)),
                ], names=["shard", "ids", "first", "terms", "bounds", "positions"])

    rows = docs.select(F.monotonically_increasing_id().alias("shard"), F.col(id_col).alias("id"),
                       text_or_empty(F.col(text_col)).alias("text"))
    schema = INDEX_SCHEMA.format(id=rows.schema["id"].dataType.simpleString())
    return write_and_read(rows.mapInArrow(build, schema), fresh_dir(spark, "word_index"), row_group_rows=SHARDS_AT_ONCE)


def _one_list(values: pa.Array) -> pa.Array:
    """An Arrow column of one row that holds all `values`."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def find_places(terms: np.ndarray, bounds: np.ndarray, positions: np.ndarray, phrases: np.ndarray,
                lengths: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Where phrases stand in one shard: phrase numbers, first and last position, and the largest shift of a word.

    `phrases` has one row of word hashes per phrase, of which the first `lengths` count.
    """
    unused = np.arange(phrases.shape[1]) >= lengths[:, None]
    term = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    present = np.flatnonzero(((terms[term] == phrases) | unused).all(axis=1))
    term, unused = term[present], unused[present]
    count = np.where(unused, np.iinfo(np.int32).max, bounds[term + 1] - bounds[term])
    rarest_first = np.argsort(count, axis=1, kind="stable")
    # One ascending list of (word, position) keys serves for all lists; the margin keeps neighbouring lists apart.
    margin = phrases.shape[1] + slop + 1
    span = len(positions) + 2 * margin
    keys = np.repeat(np.arange(len(terms)), np.diff(bounds)) * span + positions + margin
    places = np.cumsum(count[np.arange(len(present)), rarest_first[:, 0]])
    begin = 0
    while begin < len(present):
        done = places[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(places, done + PLACES_PER_STEP, "right")))
        row = np.arange(begin, end)
        rarest = rarest_first[row, 0]
        found = bounds[term[row, rarest]]
        size = count[row, rarest]
        row = np.repeat(row, size)
        at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(found, size)
        low = high = positions[at].astype(np.int64)
        start, shift = low - rarest_first[row, 0], np.zeros(len(row), np.int64)
        for nth in range(1, phrases.shape[1]):
            column = rarest_first[row, nth]
            over = unused[row, column]
            wanted = term[row, column] * span + start + column + margin
            after = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            before = np.maximum(after - 1, 0)
            near = np.where(np.abs(keys[before] - wanted) < np.abs(keys[after] - wanted), keys[before], keys[after])
            apart = np.where(over, 0, np.abs(near - wanted))
            position = np.where(over, low, near - term[row, column] * span - margin)
            keep = apart <= slop
            row, start = row[keep], start[keep]
            low, high = np.minimum(low, position)[keep], np.maximum(high, position)[keep]
            shift = np.maximum(shift, apart)[keep]
        yield present[row], low, high, shift
        begin = end


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Every place where a phrase stands in the corpus: shard, doc, start, stop, phrase, shift.

    `phrases` has one column `phrase`, an array of 1 to PHRASE_WORDS word
    hashes.  `doc` is the document's number in its shard; start and stop are
    word positions in the shard, stop excluded.  `shift` is the largest
    distance of a word from its exact place, 0 for an exact match and never
    above `slop`.  Phrases go to the executors in blocks of bounded size.
    """
    spark = index.sparkSession
    phrases = write_and_read(phrases.select("phrase").distinct(), fresh_dir(spark, "phrases"))
    blocks = phrases.count() // PHRASES_PER_BLOCK + 1
    found = None
    for block in range(blocks):
        lists = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block).toArrow()["phrase"].combine_chunks()
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        matrix = np.zeros((len(lengths), PHRASE_WORDS), np.int64)
        matrix[np.arange(PHRASE_WORDS) < lengths[:, None]] = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
        shared = spark.sparkContext.broadcast((matrix, lengths))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matrix, lengths = shared.value
            for batch in batches:
                for i in range(batch.num_rows):
                    first, terms, bounds, positions = (
                        pc.list_flatten(batch[c].slice(i, 1)).to_numpy() for c in ("first", "terms", "bounds", "positions"))
                    if not len(terms) or not len(lengths):
                        continue
                    for phrase, low, high, shift in find_places(terms, bounds, positions, matrix, lengths, slop):
                        doc = np.searchsorted(first, low, "right") - 1
                        whole = high < first[doc + 1]
                        used = matrix[phrase[whole]]
                        ends = np.concatenate([[0], np.cumsum(lengths[phrase[whole]])])
                        words = used[np.arange(PHRASE_WORDS) < lengths[phrase[whole]][:, None]]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.repeat(batch["shard"][i].as_py(), len(used)), pa.int64()),
                            pa.array(doc[whole], pa.int32()), pa.array(low[whole], pa.int32()),
                            pa.array(high[whole] + 1, pa.int32()),
                            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words)),
                            pa.array(shift[whole], pa.int32()),
                        ], names=["shard", "doc", "start", "stop", "phrase", "shift"])

        part = index.select("shard", "first", "terms", "bounds", "positions").mapInArrow(
            search, "shard long, doc int, start int, stop int, phrase array<long>, shift int")
        # A shard is a row of some megabytes, so rows go to Python one at a time.
        with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
            part = write_and_read(part, fresh_dir(spark, "phrase_matches"))
        found = part if found is None else found.unionByName(part)
    return found


def item_phrases(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, phrase): every run of PHRASE_WORDS words of each text; a shorter text is one phrase, an empty one none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = word_hashes(batch["text"])
            runs = np.where(counts > 0, np.maximum(counts - PHRASE_WORDS + 1, 1), 0)
            owner = np.repeat(np.arange(len(counts)), runs)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
            size = np.minimum(counts, PHRASE_WORDS)[owner]
            start = (np.cumsum(counts) - counts)[owner] + nth
            ends = np.concatenate([[0], np.cumsum(size)])
            at = np.arange(ends[-1]) - np.repeat(ends[:-1], size) + np.repeat(start, size)
            yield pa.RecordBatch.from_arrays(
                [batch["item"].take(pa.array(owner)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                                              pa.array(hashes[at]))],
                names=["item", "phrase"])

    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
                        text_or_empty(F.col(text_col)).alias("text"))
    return rows.mapInArrow(cut, "item string, phrase array<long>")


def benchmark_overlap(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_id: str,
                      item_text: str, slop: int = 0) -> DataFrame:
    """Per document: id, n_words, n_hit and the sorted `items` that share a phrase with it.

    `n_hit` counts the document's words inside any matched phrase.  Null texts
    have no words; an item without id counts under the empty name.  Documents
    with a null or repeated id keep a row each.  Empty tables give no rows, or
    no hits.  Other columns don't matter.
    """
    spark = docs.sparkSession
    index = index_words(docs, id_col, text_col)
    phrases = write_and_read(item_phrases(items, item_id, item_text).distinct(), fresh_dir(spark, "phrases"))
    matches = find_phrases(index, phrases, slop)
    doc = ["shard", "doc"]
    earlier = Window.partitionBy(*doc).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("start"), F.coalesce(F.max("stop").over(earlier), F.lit(0)))
    hits = (matches.select(*doc, "start", "stop").distinct()
            .withColumn("new", F.greatest(F.col("stop") - covered, F.lit(0)))
            .groupBy(*doc).agg(F.sum("new").alias("n_hit")))
    named = (matches.select(*doc, "phrase").distinct().join(phrases, "phrase")
             .groupBy(*doc).agg(F.array_sort(F.collect_set("item")).alias("items")))
    every = index.select("shard", "first", F.posexplode("ids").alias("doc", "id")).select(
        *doc, "id", (_at("first", F.col("doc") + 1) - _at("first", F.col("doc"))).cast("long").alias("n_words"))
    return every.join(hits.join(named, doc), doc, "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _at(array: str, position: Column) -> Column:
    return F.get(F.col(array), position)
