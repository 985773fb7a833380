"""What was known of earlier events, and running totals, against plain loops over made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from callscope.operators.known_history import known_history
from callscope.operators.running import in_ranges, running_before

START = dt.datetime(2023, 1, 1)


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def expected(rows):
    """(earlier, successes, latest) per record, by comparing every two rows."""
    out = {}
    for record in {r[0] for r in rows}:
        _, owner, at, _, _ = max((r for r in rows if r[0] == record), key=lambda r: r[3])
        known = {}
        for r in sorted(rows, key=lambda r: r[3]):
            if r[1] == owner and r[0] != record and r[2] < at and r[3] < at:
                known[r[0]] = r
        out[record] = (len(known), sum(r[4] for r in known.values()), max((r[2] for r in known.values()), default=None))
    return out


def found(spark, rows, partitions):
    frame = spark.createDataFrame(rows, "id long, client long, called timestamp, loaded timestamp, y int")
    got = known_history(frame, "id", "client", "called", "loaded", "y", partitions).collect()
    assert len(got) == len({r[0] for r in rows})
    epoch = dt.datetime(1970, 1, 1)
    return {r["record"]: (r["earlier"], r["successes"], r["latest"] and epoch + dt.timedelta(microseconds=r["latest"])) for r in got}


@pytest.mark.parametrize("corrected", ["answers", "everything"])
@pytest.mark.parametrize("partitions", [1, 7])
def test_known_history_equals_plain_comparison(spark, corrected, partitions):
    """Corrections change the outcome only, or also the time of the call and the client. One client
    has most calls, deliveries arrive in any order, and some rows are repeated."""
    rng = random.Random(partitions)
    rows = []
    for i in range(150):
        client, called = rng.choice([1, 1, 1, 2, 3]), day(rng.randrange(60))
        for loaded in rng.sample(range(70), rng.choice([1, 1, 2, 3])):
            if corrected == "everything" and rng.random() < 0.5:
                client, called = rng.choice([1, 2]), day(rng.randrange(60))
            rows += [(i, client, called, day(loaded), rng.randint(0, 1))] * rng.choice([1, 1, 2])
    assert found(spark, rows, partitions) == expected(rows)


def test_later_deliveries_change_nothing(spark):
    """A subscription that arrives after a call was made is not known to it."""
    rows = [(1, 1, day(1), day(2), 0), (1, 1, day(1), day(9), 1), (2, 1, day(5), day(6), 0), (3, 1, day(12), day(13), 0)]
    assert found(spark, rows, 2) == {1: (0, 0, None), 2: (1, 0, day(1)), 3: (2, 1, day(5))}
    assert found(spark, rows[:1] + rows[2:], 2)[2] == (1, 0, day(1))


def test_running_totals_of_a_group_that_spans_ranges(spark):
    rng = random.Random(1)
    rows = [(g, i, rng.randint(0, 9)) for g, size in (("a", 3), ("b", 400), ("c", 30)) for i in range(size)]
    order = [F.col("i").desc()]
    ranged = in_ranges(spark.createDataFrame(rows, "g string, i int, n long").withColumn("top", F.col("n")), ["g"], order, 6)
    assert ranged.where("g = 'b'").select("_range").distinct().count() > 2
    for r in running_before(ranged, ["g"], order, ["n"], ["top"]).collect():
        earlier = [n for g, i, n in rows if g == r["g"] and i > r["i"]]
        assert (r["n_before"], r["top_before"]) == (sum(earlier), max(earlier, default=None))
