"""Which tags go together: frequent tag sets (FP-growth; Han et al., 2000) and the rules they give."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlake.functions import text as tx
from promptlake.runtime import materialize

# A set of tags is frequent if this many records have it, and one record in so many.
MIN_RECORDS = 3
ONE_RECORD_IN = 200


def tag_associations(records: DataFrame) -> DataFrame:
    """(antecedent, consequent, records, support, confidence, lift) of every frequent set and choice of a consequent.

    `records` has one row per record with its `tags`, which are trimmed and
    lowercased; null and empty ones are dropped and repeats count once.
    """
    named = F.transform(F.coalesce("tags", F.array()), lambda t: tx.normalize_label(t))
    tags = materialize(records.select(F.array_distinct(F.filter(named, lambda t: t != "")).alias("items")))
    n = tags.count()
    least = max(MIN_RECORDS, -(-n // ONE_RECORD_IN))
    # Half a record less, since the share is multiplied by the number of records and rounded up again.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(tags)
    sets = materialize(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("records"))
                       .where(F.col("records") >= least))
    rules = sets.where(F.size("items") > 1).select("items", "records", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent"))).drop("items")
    left = sets.select(F.col("items").alias("antecedent"), F.col("records").alias("_left"))
    right = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("records").alias("_right"))
    confidence = F.col("records") / F.col("_left")
    return rules.join(left, "antecedent").join(right, "consequent").select(
        "antecedent", "consequent", "records", (F.col("records") / F.lit(n)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("_right") / F.lit(n))).alias("lift"))
