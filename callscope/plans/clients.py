"""Jobs that follow a client over several calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.columns import KEY, LABEL, LOAD_TIME
from callscope.functions.expressions import col
from callscope.operators.known_history import known_history
from callscope.operators.running import in_ranges, running_before
from callscope.sources.tables import read_table

DAY = 24 * 60 * 60 * 1_000_000
#: Longest time between two calls of a series, in microseconds.
SESSION_GAP = 30 * DAY


def client_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per contact, the client's earlier calls and subscriptions and the full days since the last
    call, as they were known when the call was made.

    A call or a subscription that was delivered later doesn't count, so the columns can serve as
    model inputs without telling a model what it could not have known.
    """
    known = known_history(read_table(spark, folder, "contacts"), KEY, "client_id", "contacted_at", LOAD_TIME, LABEL)
    days = F.floor((F.col("at") - F.col("latest")) / F.lit(DAY)).cast("int")
    return known.select(F.col("record").alias(KEY), F.col("owner").alias("client_id"), F.col("earlier").alias("earlier_calls"),
                        F.col("successes").alias("earlier_subscriptions"), days.alias("days_since_last"))


def sessions_of(calls: DataFrame, gap: int = SESSION_GAP, partitions: int | None = None) -> DataFrame:
    """Each client's ``calls`` (contact_id, client_id, contacted_at, y) in series, where a call follows the
    one before it by at most ``gap`` microseconds.

    Returns one row per series: client_id, first_call, last_call, calls, subscribed, and
    calls_to_subscription, the calls up to the first one that led to a subscription (NULL without
    one). What a call has to know of earlier ones is a running maximum, so a client's calls may
    spread over many tasks.
    """
    # Calls of the same moment go together, so that "before" means strictly before.
    calls = calls.groupBy("client_id", "contacted_at").agg(F.count("*").alias("calls"), F.count_if(col(LABEL) == 1).alias("subscribed"))
    at, order = F.unix_micros("contacted_at"), [F.col("at")]
    calls = calls.withColumn("at", at).withColumn("success", F.when(F.col("subscribed") > 0, at))
    linked = running_before(in_ranges(calls, ["client_id"], order, partitions), ["client_id"], order, maxima=["at"])
    linked = linked.withColumn("start", F.when(F.col("at_before").isNull() | (F.col("at") - F.col("at_before") > gap), F.col("at"))).drop("at_before")
    placed = running_before(in_ranges(linked, ["client_id"], order, partitions), ["client_id"], order, maxima=["start", "success"])
    placed = placed.withColumn("start", F.coalesce("start", "start_before"))
    in_time = F.coalesce(F.col("success_before") < F.col("start"), F.lit(True))
    return placed.groupBy("client_id", "start").agg(
        F.min("contacted_at").alias("first_call"), F.max("contacted_at").alias("last_call"), F.sum("calls").alias("calls"), F.sum("subscribed").alias("subscribed"),
        F.when(F.sum("subscribed") > 0, F.sum(F.when(in_time, F.col("calls")))).alias("calls_to_subscription")).drop("start")
