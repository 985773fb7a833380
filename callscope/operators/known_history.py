"""What was known of earlier events when an event happened, from records that are delivered late and
corrected later.

A delivered row counts from the moment at which both its event has happened and the row has arrived,
until a newer row of the same record counts. Each row therefore is one change at one moment, and what
was known at any time is a running total of changes; no two events are ever paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.running import in_ranges, running_before

#: Sizes of the time blocks that periods are cut into: 2^0 to 2^62 microseconds.
BLOCK_LEVELS = "sequence(0, 62)"


def known_periods(rows: DataFrame, record: str, happened: str, delivered: str, *more_keys: str) -> DataFrame:
    """``rows`` with the period in which each was the newest known row of its ``record``: after
    ``since``, when it had happened and been delivered, up to and including ``until``, NULL if it still is.

    Rows that were never the newest known one are left out, as are copies, rows that repeat a record
    and delivery time. ``more_keys`` tell rows of a record apart that don't replace each other. One
    shuffle, by ``record``.
    """
    newer = Window.partitionBy(record, *more_keys).orderBy(F.col(delivered).desc()).rowsBetween(Window.unboundedPreceding, -1)
    periods = (rows.repartition(F.col(record)).dropDuplicates([record, delivered])
               .withColumn("since", F.greatest(happened, delivered)).withColumn("until", F.min("since").over(newer)))
    return periods.filter("until is null or since < until")


def latest_in_periods(periods: DataFrame, asked: DataFrame) -> DataFrame:
    """(record, latest): for each row of ``asked`` (owner, record, at), the latest ``happened`` of the
    owner's ``periods`` (owner, record, happened, since, until) with since < at <= until, those of the
    record itself left out. Times are microseconds; an ``until`` of NULL never comes.

    A period is cut into at most two blocks of each power of two; a moment lies in one block of each.
    So both sides meet on equal keys, and a block only keeps its two latest records.
    """
    cut = periods.selectExpr("owner", "record", "happened", "since + 1 as first", "coalesce(until + 1, 1L << 62) as stop").selectExpr(
        "owner", "record", "happened", f"""inline(filter(flatten(transform(
            transform({BLOCK_LEVELS}, level -> struct(level, -shiftright(-first, level) as low, shiftright(stop, level) as high)),
            x -> if(x.low < x.high, array(if(x.low & 1 = 1, struct(x.level, x.low as block), null),
                                          if(x.high & 1 = 1, struct(x.level, x.high - 1 as block), null)), array()))),
            x -> x is not null))""")
    latest = cut.groupBy("owner", "level", "block", "record").agg(F.max("happened").alias("happened"))
    place = F.row_number().over(Window.partitionBy("owner", "level", "block").orderBy(F.col("happened").desc(), "record"))
    latest = latest.withColumn("_place", place).filter("_place <= 2").withColumnRenamed("record", "other")
    blocks = asked.join(periods.select("owner").distinct(), "owner", "left_semi").selectExpr(
        "owner", "record", f"inline(transform({BLOCK_LEVELS}, level -> struct(level, shiftright(at, level) as block)))")
    met = blocks.join(latest, ["owner", "level", "block"]).filter("record != other")
    return met.groupBy("record").agg(F.max("happened").alias("latest"))


def known_history(rows: DataFrame, record: str, owner: str, happened: str, delivered: str, success: str,
                  partitions: int | None = None) -> DataFrame:
    """(record, owner, at, earlier, successes, latest) for the newest row of each record, ``at`` being its time.

    ``earlier`` counts the owner's other records that had happened and been delivered before ``at``,
    ``successes`` those whose newest row by then has ``success`` = 1, and ``latest`` is the last of
    their times, NULL without any. Rows that repeat a record and delivery time are copies and count once.
    """
    rows = rows.select(F.col(record).alias("record"), F.col(owner).alias("owner"), F.unix_micros(happened).alias("happened"),
                       F.unix_micros(delivered).alias("delivered"), (F.col(success) == 1).cast("int").alias("success"))
    counted = known_periods(rows, "record", "happened", "delivered", "owner")
    # All windows are served by the same shuffle. The newest row of a record always counts.
    newest = Window.partitionBy("record").orderBy(F.col("delivered").desc())
    counted = counted.select("*", F.first("happened").over(newest).alias("at"), (F.row_number().over(newest) == 1).alias("is_newest"))
    of_owner = Window.partitionBy("record", "owner")
    older = of_owner.orderBy("delivered")
    own = F.max(F.when(F.col("since") < F.col("at"), F.struct("delivered", "success"))).over(of_owner)
    counted = counted.select(
        "*", F.lag("delivered").over(older).isNull().cast("int").alias("first"), F.coalesce(F.lag("success").over(older), F.lit(0)).alias("was_success"),
        (F.min("happened").over(of_owner) != F.max("happened").over(of_owner)).alias("moved"), own.alias("own"))
    # A change sorts behind the questions of the same moment, which only see what was known before.
    entries = counted.selectExpr("owner", "record", "happened", "since", "until", """inline(array_compact(array(
        struct(since as at, 1 as is_change, first as earlier, success - was_success as successes, if(moved, null, happened) as latest, moved),
        if(is_newest, struct(at, 0 as is_change, -int(own is not null) as earlier, -coalesce(own.success, 0) as successes,
                             null as latest, false as moved), null))))""")
    order = [F.col("at"), F.col("is_change")]
    ranged = in_ranges(entries, ["owner"], order, partitions)
    # A question's own share is taken from its result only, so it must not enter the totals.
    shares = {c: F.when(F.col("is_change") == 1, F.col(c)).otherwise(0) for c in ("earlier", "successes")}
    ranged = ranged.select("*", *[share.alias(f"known_{c}") for c, share in shares.items()])
    found = running_before(ranged, ["owner"], order, ["known_earlier", "known_successes"], ["latest"]).filter("is_change = 0")
    found = found.select("record", "owner", "at", (F.col("known_earlier_before") + F.col("earlier")).alias("earlier"),
                         (F.col("known_successes_before") + F.col("successes")).alias("successes"), F.col("latest_before").alias("latest"))

    # Records whose time was corrected don't keep it for good, so a running maximum can't hold them.
    moved = ranged.filter("moved").select("owner", "record", "happened", "since", "until")
    if not moved.isEmpty():
        corrected = latest_in_periods(moved, found.select("owner", "record", "at")).withColumnRenamed("latest", "_corrected")
        found = found.join(corrected, "record", "left").withColumn("latest", F.greatest("latest", "_corrected")).drop("_corrected")
    return found
