"""Exact cosine top-k search of a vector collection, with optional metadata filters.

Records and queries meet in blocks of bounded size, whatever the size of the
collection or of the query set:

1. Both sides are counted per group.  The counts give the number of record
   blocks and query blocks.
2. An id hash puts every record into one record block and every query into one
   query block of its group.  Each pair of blocks becomes one group of a
   cogrouped Arrow function, which keeps, per query, a list of its best k
   records: rounded score descending, then id.  Scores in single precision
   leave out the records that can't be among them, whatever their rounding
   error; the others are scored in double.  Where queries probe cells of an
   index, every block holds its share of each cell, and a query is scored
   against the cells it probes.
3. One shuffle by query merges those lists into the final ranking.

No pair of query and record ever becomes a row, so the memory of a task is
bounded by one pair of blocks, and a group holding a third of the collection
is spread over as many tasks as it has blocks.  Nothing is collected; the only
broadcasts are the block counts, one short row per group, and the probed cells.

Scores are cosines in double, rounded half-up to 6 decimals as Spark's
``round`` does.  Zero vectors never match; a zero query returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.functions import text as tx
from promptlake.functions.hashing import dense_from_codes
from promptlake.operators.frames import ranked_top_per_group

# Rows aimed at per block; hashing lets a block exceed them slightly.  Where several blocks of queries need every record,
# record blocks are up to so many times larger, so that queries are copied to fewer of them.
RECORD_BLOCK_ROWS = 8_192
QUERY_BLOCK_ROWS = 8_192
LARGER_BLOCKS = 2
# Scores held in memory at once by one task: records x queries of a chunk.
SCORE_CELLS = 2_000_000
# Pairs of record and sparse query whose elements are held at once; many records can score alike.
PAIRS_AT_ONCE = 1 << 16
# Groups of records whose best scores tell how good a query's k best are at least.
BAR_GROUPS = 512
# Queries with at most this share of non-zero elements are scored element by element.
SPARSE_SHARE = 1 / 16
# Such queries from word counts are scored in whole numbers: a unit vector's element of 1 becomes this.  The sums of
# queries no longer than LONGEST_COUNTS then fit 16 bits.
WHOLE = 4_000
LONGEST_COUNTS = 8
SCORE_DECIMALS = 6

# What rounding may change in a score, with room to spare.
ROUNDING_ERROR = 10.0 ** -SCORE_DECIMALS


def round_half_up(x: np.ndarray, decimals: int = SCORE_DECIMALS) -> np.ndarray:
    """Round half away from zero, on the shortest decimal form, as Spark does."""
    scale, quantum = 10.0 ** decimals, Decimal(1).scaleb(-decimals)
    y = x * scale
    out = np.round(y) / scale
    frac = np.abs(y - np.trunc(y))
    near_half = np.isfinite(y) & (np.abs(frac - 0.5) < 1e-6)
    if near_half.any():
        idx = np.flatnonzero(near_half)
        flat_x, flat_out = x.ravel(), out.ravel()
        for i in idx:
            flat_out[i] = float(Decimal(repr(float(flat_x[i]))).quantize(quantum, rounding=ROUND_HALF_UP))
        out = flat_out.reshape(x.shape)
    return out


def vector_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long vectors as one matrix of its own type."""
    arr = vectors.combine_chunks()
    lengths = pc.list_value_length(arr).to_numpy(zero_copy_only=False)
    if (lengths != lengths[0]).any():
        raise ValueError("vectors of one search must all have the same length")
    return pc.list_flatten(arr).to_numpy(zero_copy_only=False).reshape(len(lengths), -1)


def label_positions(labels: pa.ChunkedArray) -> dict[str, np.ndarray]:
    """For every label, the positions of the records that carry it."""
    arr = labels.combine_chunks()
    owner = pc.list_parent_indices(arr).to_numpy(zero_copy_only=False)
    encoded = pc.list_flatten(arr).dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[order], np.arange(len(encoded.dictionary) + 1))
    return {name: owner[order[bounds[i]:bounds[i + 1]]] for i, name in enumerate(encoded.dictionary.to_pylist())}


def carrying(labels: dict[str, np.ndarray], wanted: tuple, n: int) -> np.ndarray:
    """Mask of the `n` records that carry every wanted label."""
    mask = np.ones(n, dtype=bool)
    for name in wanted:
        one = np.zeros(n, dtype=bool)
        one[labels.get(name, [])] = True
        mask &= one
    return mask


def row_norms(mat: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", mat, mat, dtype=np.float64))


def _unit(mat: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """The rows of `mat` at unit length in single precision."""
    return np.divide(mat, norm[:, None], out=np.empty(mat.shape, np.float32), casting="same_kind")


def unit_columns(mat: np.ndarray, norm: np.ndarray, rows: np.ndarray, dtype: type) -> np.ndarray:
    """The chosen rows of `mat` at unit length, one per column, in single precision or in whole numbers."""
    out = np.empty((mat.shape[1], len(rows)), dtype)
    for start in range(0, len(rows), 1024):
        some = rows[start:start + 1024]
        unit = _unit(mat[some], norm[some])
        out[:, start:start + 1024] = (np.rint(unit * WHOLE) if dtype == np.int16 else unit).T
    return out


def _rough_scores(queries: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Products of unit queries (rows) and unit records (columns) in single precision."""
    if np.count_nonzero(queries) > SPARSE_SHARE * queries.size:
        return queries @ records
    out = np.zeros((len(queries), records.shape[1]), np.float32)
    part = np.empty(records.shape[1], np.float32)
    for query, total in zip(queries, out):
        for i in np.flatnonzero(query):
            total += np.multiply(records[i], query[i], out=part)
    return out


def _cell_scores(queries: np.ndarray, records: np.ndarray, probed: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Like ``_rough_scores`` for records that lie together by cell; -inf where a query does not probe the cell."""
    out = np.full((len(queries), records.shape[1]), -np.inf, np.float32)
    for cell, (first, last) in enumerate(zip(bounds, bounds[1:])):
        asking = np.flatnonzero(probed[:, cell])
        if len(asking) and first < last:
            out[asking, first:last] = queries[asking] @ records[:, first:last]
    return out


def _counts(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Queries as whole multiples of their smallest element, and which of them are few, small multiples."""
    size = np.abs(queries)
    smallest = np.where(size > 0, size, np.inf).min(axis=1, keepdims=True)
    ratio = queries / smallest
    counts = np.rint(ratio)
    fits = (np.abs(ratio - counts).max(axis=1) < 1e-5) & (row_norms(counts) <= LONGEST_COUNTS)
    return counts, fits & (np.count_nonzero(queries, axis=1) <= SPARSE_SHARE * queries.shape[1])


def _whole_scores(counts: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Products of word counts (rows) and records in whole numbers (columns)."""
    out = np.zeros((len(counts), records.shape[1]), np.int16)
    part = np.empty(records.shape[1], np.int16)
    owner, used = np.nonzero(counts)
    totals, rows = list(out), list(records)
    for q, i, times in zip(owner.tolist(), used.tolist(), counts[owner, used].astype(np.int16).tolist()):
        if times == 1:
            np.add(totals[q], rows[i], out=totals[q])
        elif times == -1:
            np.subtract(totals[q], rows[i], out=totals[q])
        else:
            np.add(totals[q], np.multiply(rows[i], np.int16(times), out=part), out=totals[q])
    return out


def contenders(rough: np.ndarray, k: np.ndarray, error: float | np.ndarray,
               floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """(query, record) positions that hold every query's k best, if `rough` scores are off by `error` at most.

    Rough scores below `floor` are left out.
    """
    n = rough.shape[1]
    groups = min(n, max(BAR_GROUPS, 4 * int(k.max())))
    whole = n - n % groups
    grouped = rough[:, :whole].reshape(len(rough), -1, groups)
    best = grouped.max(axis=1)
    # The best of k groups are k records, so the k-th best of all scores no less than the worst of them.
    bar = np.sort(best, axis=1)[np.arange(len(rough)), groups - np.minimum(k, groups)]
    bar = np.maximum(bar - 2.0 * error, floor)
    bar = (np.floor(bar) if rough.dtype == np.int16 else bar).astype(rough.dtype)
    # Only groups whose best reaches the bar are looked into.
    q, group = np.divmod(np.flatnonzero(best >= bar[:, None]), groups)
    one, row = np.nonzero(grouped[q, :, group] >= bar[q, None])
    rest, last = np.nonzero(rough[:, whole:] >= bar[:, None])
    return np.divmod(np.sort(np.append(q[one] * n + row * groups + group[one], rest * n + whole + last)), n)


def best_in_order(score: np.ndarray, bounds: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Positions of the k[i] best scores of every run bounds[i] to bounds[i + 1], best first, equal ones in order."""
    return np.concatenate([first + np.argsort(-score[first:last], kind="stable")[:n]
                           for n, first, last in zip(k, bounds, bounds[1:])])


def _query_matrix(queries: pa.Table) -> np.ndarray:
    if "codes" not in queries.column_names:
        return vector_matrix(queries["embedding"])
    return pc.list_flatten(dense_from_codes(queries["codes"])).to_numpy().reshape(queries.num_rows, -1)


def _probed(queries: pa.Table, cells: np.ndarray) -> np.ndarray:
    """Which of `cells` (ascending) every query probes."""
    lists = queries["probe_cells"].combine_chunks()
    owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    wanted = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
    out = np.zeros((queries.num_rows, len(cells)), bool)
    out[owner, at] = cells[at] == wanted
    return out


def _block_top_k(records: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best k records of every query within one pair of blocks: query positions, record positions, scores.

    Hits of one query lie together, best first.
    """
    mat, qmat = vector_matrix(records["embedding"]), _query_matrix(queries)
    norm, qnorm = row_norms(mat), row_norms(qmat)
    k = queries["k"].to_numpy().astype(np.int64)
    by_id = pc.sort_indices(records["id"]).to_numpy().astype(np.int64)
    by_id = by_id[np.isfinite(norm[by_id]) & (norm[by_id] > 0)]
    place = np.empty(len(mat), np.int64)
    place[by_id] = np.arange(len(by_id))
    with_cells = "probe_cells" in queries.column_names
    if with_cells:
        cell = records["cell"].to_numpy()
        cells = np.unique(cell)
        probed = _probed(queries, cells)
        by_id = by_id[np.argsort(cell[by_id], kind="stable")]
    # Zero vectors and those with null or non-finite elements neither match nor are matched.
    valid = np.flatnonzero(np.isfinite(qnorm) & (qnorm > 0))
    asking = {(): valid}
    if "labels" in queries.column_names:
        labels = label_positions(records["labels"])
        asking = {}
        for q, wanted in zip(valid, queries["labels"].take(pa.array(valid)).to_pylist()):
            asking.setdefault(tuple(wanted), []).append(q)
    # Sums of this many products of unit vectors, and rounding to SCORE_DECIMALS.
    error = (mat.shape[1] + 8) * 2.0 ** -24 + ROUNDING_ERROR
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def settle(block: np.ndarray, q: np.ndarray, r: np.ndarray) -> None:
        """Score in double the records `r` for the queries `q` of `block`, and keep the best."""
        bounds = np.searchsorted(q, np.arange(len(block) + 1))
        most = np.count_nonzero(qmat[block], axis=1).max()
        products = np.empty(len(q))
        if most <= SPARSE_SHARE * qmat.shape[1]:
            # The elements that are not zero come first, then zeros as far as the longest query goes.
            used = np.argsort(qmat[block] == 0, axis=1, kind="stable")[:, :most]
            weights = np.take_along_axis(qmat[block], used, 1).astype(np.float64)
            for start in range(0, len(q), PAIRS_AT_ONCE):
                some = slice(start, start + PAIRS_AT_ONCE)
                products[some] = np.einsum("ij,ij->i", mat[r[some, None], used[q[some]]], weights[q[some]])
        else:
            for one, first, last in zip(block, bounds, bounds[1:]):
                products[first:last] = mat[r[first:last]].astype(np.float64) @ qmat[one].astype(np.float64)
        q = block[q]
        score = round_half_up(products / (norm[r] * qnorm[q]))
        # Records come in the order of their ids.
        keep = best_in_order(score, bounds, k[block])
        found.append((q[keep], r[keep], score[keep]))

    for wanted, asked in asking.items():
        rows = by_id[carrying(labels, wanted, len(mat))[by_id]] if wanted else by_id
        if not len(rows):
            continue
        asked = np.asarray(asked, np.int64)
        chunk = max(1, SCORE_CELLS // len(rows))
        most = np.minimum(k, len(rows))
        left = asked
        if not with_cells:
            left = [asked[:0]]
            records_whole = None
            for start in range(0, len(asked), chunk):
                block = asked[start:start + chunk]
                counts, fits = _counts(qmat[block])
                left.append(block[~fits])
                block, counts = block[fits], counts[fits]
                if len(block):
                    if records_whole is None:
                        records_whole = unit_columns(mat, norm, rows, np.int16)
                    off = np.abs(counts).sum(axis=1) / 2 + WHOLE * row_norms(counts) * error
                    q, r = contenders(_whole_scores(counts, records_whole), most[block], off)
                    settle(block, q, rows[r])
            left = np.concatenate(left)
            records_whole = None
        if not len(left):
            continue
        unit = unit_columns(mat, norm, rows, np.float32)
        cell_bounds = np.append(np.searchsorted(cell[rows], cells), len(rows)) if with_cells else None
        for start in range(0, len(left), chunk):
            block = left[start:start + chunk]
            unit_queries = _unit(qmat[block], qnorm[block])
            if with_cells:
                # No score is below -1, so only records of cells that are not probed fall under the floor.
                q, r = contenders(_cell_scores(unit_queries, unit, probed[block], cell_bounds), most[block], error, -2.0)
                r = rows[r]
                r = r[np.lexsort((place[r], q))]
            else:
                q, r = contenders(_rough_scores(unit_queries, unit), most[block], error)
                r = rows[r]
            settle(block, q, r)
    return tuple(np.concatenate(part) for part in zip(*found))


# Scores a pair of blocks: query positions, record positions and scores, as ``_block_top_k`` returns them.
BlockSearch = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _score_blocks(out_cols: list[str], block_top_k: BlockSearch):
    def kernel(records: pa.Table, queries: pa.Table) -> pa.Table:
        if not records.num_rows or not queries.num_rows:
            q = r = np.zeros(0, dtype=np.int64)
            score = np.zeros(0)
        else:
            q, r, score = block_top_k(records, queries)
        starts = np.flatnonzero(np.diff(q, prepend=-1))
        hits = pa.StructArray.from_arrays([pa.array(-score), records["id"].take(pa.array(r)).combine_chunks()],
                                          names=["below", "id"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(q)), pa.int32()), hits)
        return queries.select(out_cols).take(pa.array(q[starts])).append_column("hits", lists)

    return kernel


def search_lists(
    records: DataFrame,
    queries: DataFrame,
    *,
    group_cols: list[str] = ["config"],
    key_col: str = "query_id",
    with_filters: bool = False,
    with_cells: bool = False,
    record_block_rows: int = RECORD_BLOCK_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    block_top_k: BlockSearch = _block_top_k,
) -> DataFrame:
    """Per query, the list of its best k records of the same group by rounded cosine; ties by id.

    `records`: group_cols, id, embedding.  `queries`: group_cols, key_col,
    embedding, k; key_col is unique within a group.  Hashed queries may have
    `codes` (see ``token_codes``) in place of embedding, which are much
    shorter.  With filters both sides have `labels` (see ``filter_labels``),
    and a record must carry all labels of the query.  With cells, records have
    `cell` and queries `probe_cells`, and a query only meets the records of
    those cells.  Both sides are read twice, once to count them, so pass a
    written or checkpointed table where computing one is costly.
    `block_top_k` may score by something other than cosine, on whatever arrays
    `embedding` then holds.  Output: group_cols, key_col, and `hits` for
    ``list_hits``; queries that find nothing are left out.
    """
    extra = ["labels"] if with_filters else []
    keys = list(group_cols)
    vector = "codes" if "codes" in queries.columns else "embedding"
    recs = records.select(*keys, "id", "embedding", *extra, *(["cell"] if with_cells else [])).where(
        F.col("embedding").isNotNull())
    qs = queries.where(F.col("k") > 0).select(*keys, key_col, vector, "k", *extra,
                                              *(["probe_cells"] if with_cells else []))
    if with_cells:
        # Records of cells that no query probes drop out before any vector is shuffled.
        recs = recs.join(F.broadcast(qs.select(*keys, F.explode("probe_cells").alias("cell")).distinct()),
                         [*keys, "cell"], "left_semi")
    # So do groups without a record or without a query.
    sizes = recs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_records")).join(
        qs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_queries")), keys)
    query_blocks = F.ceil(F.col("_queries") / F.lit(query_block_rows)).cast("int")
    larger = F.least(query_blocks, F.lit(LARGER_BLOCKS))
    counts = F.broadcast(sizes.select(*keys, query_blocks.alias("_query_blocks"), F.ceil(
        F.col("_records") / (F.lit(record_block_rows) * larger)).cast("int").alias("_record_blocks")))

    def blocks(df: DataFrame, own: str, own_key: str, own_count: str, other: str, other_count: str) -> DataFrame:
        """Every row in its own block, once for each block of the other side."""
        return df.join(counts, keys).select(
            *df.columns, F.pmod(F.xxhash64(own_key), F.col(own_count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other_count) - 1)).alias(other))

    left = blocks(recs, "_record_block", "id", "_record_blocks", "_query_block", "_query_blocks")
    right = blocks(qs.where(F.size(vector) > 0),
                   "_query_block", key_col, "_query_blocks", "_record_block", "_record_blocks")
    # Queries may derive from the records; new column identities keep the two sides apart.
    right = right.toDF(*right.columns)
    pair = [*keys, "_record_block", "_query_block"]
    out_cols = [*group_cols, key_col, "k"]
    schema = ", ".join(f"`{c}` {queries.schema[c].dataType.simpleString()}" for c in out_cols)
    scored = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(
        _score_blocks(out_cols, block_top_k), f"{schema}, hits array<struct<below: double, id: string>>")
    merged = scored.groupBy(*group_cols, key_col).agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
                                                    F.max("k").alias("k"))
    return merged.select(*group_cols, key_col, _first("hits", F.col("k")).alias("hits"))


def _first(array: str, n: Column) -> Column:
    return F.slice(array, F.lit(1), F.least(n, F.lit(2**31 - 1)).cast("int"))


def list_hits(lists: DataFrame, columns: list[str], k: Column | None = None) -> DataFrame:
    """One row per hit, of the first `k` of each list if given: columns, rank, id, score."""
    hits = F.col("hits") if k is None else _first("hits", k)
    return lists.select(*columns, F.posexplode(hits).alias("_nth", "_hit")).select(
        *columns, (F.col("_nth") + 1).cast("bigint").alias("rank"), F.col("_hit.id").alias("id"),
        (-F.col("_hit.below")).alias("score"))


def search_top_k(records: DataFrame, queries: DataFrame, *, group_cols: list[str] = ["config"],
                 key_col: str = "query_id", **options) -> DataFrame:
    """The hits of ``search_lists``, which takes the same arguments: group_cols, key_col, rank, id, score."""
    return list_hits(search_lists(records, queries, group_cols=group_cols, key_col=key_col, **options),
                     [*group_cols, key_col])


def filter_labels(category: Column | str, tags: Column | str) -> Column:
    """The `labels` of a search with filters, from a normalised category and an array of normalised tags.

    Records list what they carry, queries what they ask for; nulls are left out.
    """
    named = F.transform(tags, lambda t: F.concat(F.lit("tag="), t))
    return F.array_compact(F.concat(F.array(F.concat(F.lit("category="), category)), F.coalesce(named, F.array())))


def search_filtered(records: DataFrame, queries: DataFrame, *, key_col: str = "query_id",
                    with_cells: bool = False) -> DataFrame:
    """``search_top_k`` within each query's filters: (config, key, rank, id, score)."""
    return list_hits(filtered_lists(records, queries, key_col=key_col, with_cells=with_cells), ["config", key_col])


def filtered_lists(records: DataFrame, queries: DataFrame, *, key_col: str = "query_id",
                   with_cells: bool = False, block_top_k: BlockSearch = _block_top_k) -> DataFrame:
    """``search_lists`` within each query's filters: (config, key, hits).

    `records` have category and tags; `queries` have filter_category and
    filter_tag, normalised, null where anything will do.  Every record lies on
    the shelf of its category and on the shelf of all records.  A query reads
    one shelf, so records of other categories are never scored for it, and
    shelves that no query reads are dropped before any vector is shuffled.
    """
    any_category = F.lit(None).cast("string")
    name = lambda c: F.concat(F.lit("category="), c)
    shelves = F.array_compact(F.array(F.lit(""), name(F.col("category_norm"))))
    recs = filter_columns(records).withColumn("labels", filter_labels(any_category, F.col("tags_norm")))
    asked = queries.withColumns({"_shelf": F.coalesce(name(F.col("filter_category")), F.lit("")),
                                 "labels": filter_labels(any_category, F.array("filter_tag"))})
    found = search_lists(recs.withColumn("_shelf", F.explode(shelves)), asked, group_cols=["config", "_shelf"],
                         key_col=key_col, with_filters=True, with_cells=with_cells, block_top_k=block_top_k)
    return found.drop("_shelf")


def filter_columns(records: DataFrame) -> DataFrame:
    """Add category_norm and tags_norm: the trimmed, lowercased category and tags."""
    return records.withColumn("category_norm", tx.normalize_label(F.col("category"))).withColumn(
        "tags_norm", F.transform(F.col("tags"), lambda t: tx.normalize_label(t))
    )


def metadata_matches(records: DataFrame, queries: DataFrame, key_col: str = "query_id") -> DataFrame:
    """Every (query, record) pair where the record meets the query's filters; no ranking.

    Matching is an equi-join on the normalised category, or on a normalised
    tag (each record's distinct tags exploded), never a comparison of all
    pairs.  `records` has id, category_norm and tags_norm; `queries` has
    key_col, filter_category and filter_tag, normalised.  Queries without
    filters match nothing.
    """
    q = queries.where(F.col("filter_category").isNotNull() | F.col("filter_tag").isNotNull())
    by_cat = q.where(F.col("filter_category").isNotNull()).join(
        records, F.col("filter_category") == F.col("category_norm"))
    by_cat = by_cat.where(F.col("filter_tag").isNull() | F.array_contains("tags_norm", F.col("filter_tag")))
    tags = records.select("id", F.explode(F.array_distinct("tags_norm")).alias("_tag")).where(F.col("_tag").isNotNull())
    by_tag = q.where(F.col("filter_category").isNull()).join(tags, F.col("filter_tag") == F.col("_tag"))
    return by_cat.select(key_col, "id").unionByName(by_tag.select(key_col, "id"))


def compare_rankings(hits: DataFrame, left: str = "config_a", right: str = "config_b") -> DataFrame:
    """Per query: list sizes, common ids, Jaccard overlap and mean rank shift of two configurations."""
    a = hits.where(F.col("config") == left).select("query_id", "id", F.col("rank").alias("_ra"))
    b = hits.where(F.col("config") == right).select("query_id", "id", F.col("rank").alias("_rb"))
    both = a.join(b, ["query_id", "id"], "full_outer")
    out = both.groupBy("query_id").agg(
        F.count("_ra").alias("n_a"),
        F.count("_rb").alias("n_b"),
        F.count_if(F.col("_ra").isNotNull() & F.col("_rb").isNotNull()).alias("n_common"),
        F.count(F.lit(1)).alias("_union"),
        F.avg(F.abs(F.col("_ra") - F.col("_rb")).cast("double")).alias("rank_shift"),
    )
    return out.select(
        "query_id", *[F.col(c).cast("bigint") for c in ["n_a", "n_b", "n_common"]],
        (F.col("n_common") / F.col("_union")).cast("double").alias("jaccard"), "rank_shift",
    )


# Weight of the engagement signals added to the similarity score.
ENGAGEMENT_WEIGHT = 0.05
ENGAGEMENT_FIELDS = ["likes", "upvotes", "views", "uses"]


def rerank_by_engagement(hits: DataFrame, engagement: DataFrame, members: DataFrame,
                         weight: float = ENGAGEMENT_WEIGHT, fields: list[str] = ENGAGEMENT_FIELDS) -> DataFrame:
    """Add weighted, log-scaled engagement to each hit's score and rank again.

    `engagement` has id and the `fields`; `members` has config and id, the
    records of each collection, over which each field's maximum is taken.
    """
    e = engagement.select("id", *[F.greatest(F.coalesce(F.col(f), F.lit(0)), F.lit(0)).alias(f) for f in fields])
    maxima = members.select("config", "id").join(e, "id").groupBy("config").agg(
        *[F.max(f).alias(f"_max_{f}") for f in fields])
    joined = hits.join(e, "id").join(F.broadcast(maxima), "config")

    def scaled(f: str) -> F.Column:
        v = F.coalesce(F.col(f), F.lit(0))
        m = F.coalesce(F.col(f"_max_{f}"), F.lit(0))
        return F.when(m > 0, F.log1p(v.cast("double")) / F.log1p(m.cast("double"))).otherwise(F.lit(0.0))

    bonus = sum((scaled(f) for f in fields[1:]), scaled(fields[0]))
    scored = joined.withColumn("final_score", F.round(F.col("score") + F.lit(weight) * bonus, SCORE_DECIMALS))
    ranked = ranked_top_per_group(scored, ["config", "query_id"], [F.desc("final_score"), F.asc("id")],
                                  F.lit(2**31 - 1))
    return ranked.select("config", "query_id", "rank", "id", "score", "final_score")


def hits_with_records(hits: DataFrame, collections: DataFrame, preview_chars: int = 300) -> DataFrame:
    """Each hit with its record's title, category, subcategory, tags and a document preview."""
    recs = collections.select(
        F.col("collection").alias("config"), "id",
        F.col("metadata.title").alias("title"), F.col("metadata.category").alias("category"),
        F.col("metadata.subcategory").alias("subcategory"), F.col("metadata.tags").alias("tags"),
        tx.text_preview("document", preview_chars).alias("preview"),
    )
    # Every hit has a record; an inner join lets the few hits be the broadcast side.
    return hits.join(recs, ["config", "id"]).select(
        "config", "query_id", "rank", "id", "score", "title", "category", "subcategory", "tags", "preview")
