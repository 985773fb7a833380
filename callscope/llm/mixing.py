"""Mix the sources of a corpus to target weights, measured in words.

Every source gets a target size. A source below its target is taken whole as often as it fits;
what is left comes from a weighted sample without replacement (Efraimidis-Spirakis): documents are
ordered by an exponential random key divided by their quality weight and taken until the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.common import running_totals, stored, word_count

SOURCE_WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2.0


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = SHARE,
                   most: float = MOST_EPOCHS) -> DataFrame:
    """Add ``source_no`` and ``target`` to one row per source (source, source_size).

    Sources in order of their name, NULL last, take the weights in turn and divide ``share`` times
    the size of all sources by them. No target exceeds ``most`` times its source: what such a
    source can't take is divided among the others in the same way.
    """
    ranked = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") - 1) % len(weights) + 1)
    ranked = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    # In order of the words per weight at which sources fill up, suppose that all earlier ones are
    # full. The rest per weight then rises up to the first source that stays below its limit.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = F.max("per_weight").over(Window.partitionBy())
    return (ranked.withColumn("per_weight", (total - earlier) / later)
            .select("source", "source_size", "source_no", F.least("most", level * F.col("weight")).alias("target")))


def random_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """Exponential random number with rate ``weight``, the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        quality: DataFrame | None = None, seed: int = 42, **targets: object) -> DataFrame:
    """How many words of each document the mix takes.

    ``quality`` may hold a weight per document (doc_id, weight above 0); others weigh 1. Returns
    one row per document: doc_id, size, source_size, target and taken. At most one document of a
    source is taken in part, so that each source meets its target to the word. NULL and empty texts
    have size 0; rows with a NULL source are a source of their own. ``targets`` are the options of
    source_targets.
    """
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    if quality is not None:
        known = quality.groupBy("doc_id").agg(F.max("weight").alias("weight")).where("weight > 0")
        sized = sized.join(known, "doc_id", "left")
    else:
        sized = sized.withColumn("weight", F.lit(1.0))
    sized = stored(sized.withColumn("weight", F.coalesce("weight", F.lit(1.0))), "sizes")
    goals = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **targets)
    goals = goals.withColumnRenamed("source", "goal_source")
    keyed = sized.join(goals, sized["source"].eqNullSafe(goals["goal_source"])).drop("goal_source", "source")
    keyed = keyed.withColumn("key", random_key(F.col("doc_id"), F.col("weight"), seed)).drop("weight")
    placed = running_totals(keyed, "source_no", ["key", "doc_id"], "size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return placed.select("doc_id", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"))
