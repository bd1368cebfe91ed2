"""Mix sources to target weights by entropy balancing.

Every source gets a number of words to contribute.  Among all document rates
between zero and a cap that reach those numbers, entropy balancing picks the
ones closest to taking each document once.  They have the form
min(cap, exp(lambda * words)) with one multiplier per source, found by Newton
iterations on the convex dual.  The sums an iteration needs depend only on how
many documents of each length a source has, so the corpus is read once and
the iterations run over that table.  Rates are then rounded into whole copies
so that each source's words come within a few words of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promptlake.llm.columns import unused_names
from promptlake.runtime import fresh_dir, write_and_read

# Largest relative distance from a source's target at which the iterations stop.
TOLERANCE = 1e-7
NEWTON_ROUNDS = 100
FILL_ROUNDS = 8
# Leading hash bits that split the documents of one source and length when some of them get one more copy.
SPLIT_BITS = 12


def source_key(source: Column) -> Column:
    """A join key for a source that keeps null apart from the empty name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """`sizes` (source, source_size) with `target`, the words each source contributes.

    Sources take `weights` in turn, in code point order with null last, and
    share `share` times all words.  No target exceeds `cap` times the source's
    size; the excess goes to the others by weight.  That fills the sources
    like connected vessels: in order of cap over weight, each one is full
    if its cap lies below its share of what the full ones before it leave.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(cap))
    everything = Window.partitionBy()
    by_fullness = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier),
                                                                                    F.lit(0.0))
    open_weight = F.sum("weight").over(by_fullness.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("limit") / F.col("weight") <= F.col("left") / F.col("open_weight")
    # Past the first source that is not full, what is left per weight only falls.
    level = F.max(F.when(~F.col("full"), F.col("left") / F.col("open_weight"))).over(everything)
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("left", left).withColumn("open_weight", open_weight)
            .withColumn("full", full).withColumn("level", level)
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("level")).alias("target")))


def _solve_multipliers(lengths: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """(key, multiplier) per source: the root of its dual gradient, by bracketed Newton steps.

    `lengths` has (key, size, docs).  The gradient, words taken minus target,
    rises with the multiplier, so each step also narrows an interval around
    the root, and a Newton step that would leave the interval halves it instead.
    """
    spark = lengths.sparkSession
    shortest = lengths.where("size > 0").groupBy("key").agg(F.min("size").alias("least"))
    ratio = F.col("target") / F.col("source_size")
    state = (targets.where("source_size > 0").join(shortest, "key")
             .withColumn("low", F.when(ratio < 1, F.log(ratio) / F.col("least")).otherwise(F.lit(0.0)))
             .withColumn("high", F.when(ratio > 1, F.lit(cap).cast("double")).otherwise(F.lit(1.0)))
             .withColumn("high", F.log("high") / F.col("least"))
             .withColumn("multiplier", F.when(ratio >= cap * (1 - TOLERANCE), F.col("high")).otherwise(F.lit(0.0)))
             .select("key", "target", "low", "high", "multiplier"))
    state = write_and_read(state, fresh_dir(spark, "mix_state"))
    for _ in range(NEWTON_ROUNDS):
        # Past the cap a rate no longer moves; the bound on the exponent keeps exp finite there.
        tilt = F.exp(F.least(F.col("multiplier") * F.col("size"), F.log(F.lit(float(cap))) + 1))
        words = F.col("docs") * F.col("size")
        sums = (lengths.join(state, "key")
                .groupBy("key", "target", "low", "high", "multiplier")
                .agg((F.sum(words * F.least(tilt, F.lit(float(cap)))) - F.col("target")).alias("over"),
                     F.sum(F.when(tilt < cap, words * F.col("size") * tilt).otherwise(0.0)).alias("slope")))
        sums = sums.withColumn("done", F.abs("over") <= TOLERANCE * F.col("target"))
        low = F.when(F.col("over") < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide("over", "slope")
        step = F.when(newton.between(F.col("low"), F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = write_and_read(
            sums.withColumn("low", low).withColumn("high", high)
            .select("key", "target", "low", "high", "done",
                    F.when(F.col("done"), F.col("multiplier")).otherwise(step).alias("multiplier")),
            fresh_dir(spark, "mix_state"))
        if not state.where("not done").take(1):
            return state.select("key", "multiplier")
    raise RuntimeError("the source multipliers did not converge")


def _round_to_copies(lengths: DataFrame, targets: DataFrame, multipliers: DataFrame, cap: int) -> DataFrame:
    """(key, size, docs, copies): whole copies per source and document length.

    From long to short documents, the running number of copies follows the
    running sum of rates, rounded down.  What is then missing from the target
    goes to further copies of the longest documents that still fit.
    """
    rate = F.round(F.least(F.exp(F.least(F.col("multiplier") * F.col("size"), F.lit(50.0))), F.lit(float(cap))), 9)
    source = Window.partitionBy("key")
    upto = source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    cells = (lengths.where("size > 0").join(multipliers, "key").join(targets.select("key", "target"), "key")
             .withColumn("due", F.floor(F.sum(F.col("docs") * rate).over(upto) + F.lit(1e-6)))
             .withColumn("copies", F.col("due") - F.coalesce(F.lag("due").over(source.orderBy(F.desc("size"))),
                                                             F.lit(0)))
             .withColumn("copies", F.least("copies", F.col("docs") * cap)))
    for _ in range(FILL_ROUNDS):
        cells = cells.withColumn("missing", F.floor(F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)))
        fits = (F.col("size") <= F.col("missing")) & (F.col("copies") < F.col("docs") * cap)
        cells = cells.withColumn("fill", F.max(F.when(fits, F.col("size"))).over(source))
        extra = F.least(F.col("docs") * cap - F.col("copies"), F.floor(F.col("missing") / F.col("size")))
        cells = cells.withColumn("copies", F.when(F.col("size") == F.col("fill"), F.col("copies") + extra)
                                 .otherwise(F.col("copies")))
    return cells.select("key", "size", "docs", "copies")


def _last_draws(drawn: DataFrame, cells: DataFrame) -> DataFrame:
    """(key, size, base, last): documents take `base` copies, and one more if their draw is at most `last`.

    `drawn` has (key, size, draw) per document.  Finding the draw that ends a
    cell's extra copies ranks only the documents of one slice of the draws, so
    a source and length that many documents share is never sorted whole.
    """
    slice_of = F.shiftrightunsigned("draw", 64 - SPLIT_BITS)
    extras = cells.select("key", "size", F.floor(F.col("copies") / F.col("docs")).alias("base"),
                          (F.col("copies") % F.col("docs")).alias("extra"))
    cell = Window.partitionBy("key", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = (drawn.groupBy("key", "size", slice_of.alias("slice")).agg(F.count(F.lit(1)).alias("docs"))
              .withColumn("upto", F.sum("docs").over(cell))
              .join(extras.where("extra > 0"), ["key", "size"])
              .where("upto >= extra and upto - docs < extra")
              .select("key", "size", "slice", (F.col("extra") - F.col("upto") + F.col("docs")).alias("rank")))
    # Draws are compared as unsigned numbers, in which order their slices lie.
    unsigned = F.col("draw").bitwiseXOR(F.lit(-(1 << 63)))
    last = (drawn.withColumn("slice", slice_of).join(slices, ["key", "size", "slice"])
            .groupBy("key", "size", "rank").agg(F.sort_array(F.collect_list(unsigned)).alias("draws"))
            .select("key", "size", F.element_at("draws", F.col("rank").cast("int")).alias("last")))
    return extras.join(last, ["key", "size"], "left").select("key", "size", "base", "last")


def mix_sources(docs: DataFrame, id_col: str, source_col: str, size: Column, *, weights: Sequence[float],
                share: float, cap: int, seed: int = 29) -> DataFrame:
    """`docs` with how often the mix takes each document.

    Adds `size` (words, as the `size` expression gives them), `source_size`,
    `target` (both of the row's source, in words) and `copies` (0 to `cap`),
    replacing input columns of those names.  The same input gives the same
    copies in every run.

    Null is a source of its own.  Documents without words take one copy and
    count for nothing.  A source without words has target 0.  Rows that repeat
    an id within one source and size get equal copies.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    key, draw, words, base, last, source_words, goal = unused_names(
        docs, "key", "draw", "words", "base", "last", "source_words", "goal")
    keyed = docs.withColumns({words: size.cast("long"), key: source_key(F.col(source_col)),
                              draw: F.xxhash64(F.lit(seed), F.col(id_col))})
    drawn = write_and_read(keyed.select(F.col(source_col).alias("source"), F.col(key).alias("key"),
                                        F.col(words).alias("size"), F.col(draw).alias("draw")),
                           fresh_dir(spark, "mix_sizes"))
    lengths = write_and_read(drawn.groupBy("source", "key", "size").agg(F.count(F.lit(1)).alias("docs")),
                             fresh_dir(spark, "mix_lengths"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"))
    targets = write_and_read(source_targets(sizes, weights, share, cap).withColumn("key", source_key(F.col("source"))),
                             fresh_dir(spark, "mix_targets"))
    lengths = lengths.drop("source")
    multipliers = _solve_multipliers(lengths, targets, cap)
    cells = _round_to_copies(lengths, targets, multipliers, cap)
    plan = write_and_read(
        _last_draws(drawn.drop("source"), write_and_read(cells, fresh_dir(spark, "mix_copies"))),
        fresh_dir(spark, "mix_plan"))

    columns = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    extra = (F.col(draw).bitwiseXOR(F.lit(-(1 << 63))) <= F.col(last)).cast("int")
    plan = plan.select(F.col("key").alias(key), F.col("size").alias(words), F.col("base").alias(base),
                       F.col("last").alias(last))
    totals = targets.select(F.col("key").alias(key), F.col("source_size").alias(source_words),
                            F.col("target").alias(goal))
    return (keyed.join(plan, [key, words], "left").join(totals, key)
            .select(*columns, F.col(words).alias("size"), F.col(source_words).alias("source_size"),
                    F.col(goal).alias("target"),
                    F.coalesce(F.col(base) + F.coalesce(extra, F.lit(0)), F.lit(1)).cast("int").alias("copies")))
