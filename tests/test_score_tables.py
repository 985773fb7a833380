"""Tables over model scores against plain loops on made-up scores with many ties."""

import random

import pytest

from callscope.plans.scores import calibration, compare_areas, gain_table


@pytest.mark.parametrize("partitions", [1, 6])
def test_gain_table_equals_plain_ranking(spark, partitions):
    rng = random.Random(partitions)
    rows = [(v, i, rng.randint(0, 20) / 20, rng.randint(0, 1) if v != "none" else 0) for v, size in (("big", 507), ("few", 4), ("none", 25)) for i in range(size)]
    got = {}
    for r in gain_table(spark.createDataFrame(rows, "version string, id long, score double, y int"), "version", "score", "id", partitions=partitions).collect():
        got[r["version"], r["part"]] = r
    for version in ("big", "few", "none"):
        own = sorted((r for r in rows if r[0] == version), key=lambda r: (-r[2], r[1]))
        total, reached = sum(r[3] for r in own), 0
        parts = [i * 10 // len(own) + 1 for i in range(len(own))]
        for part in sorted(set(parts)):
            inside = [r for r, p in zip(own, parts) if p == part]
            hits = sum(r[3] for r in inside)
            reached += hits
            found = got.pop((version, part))
            assert (found["n"], found["positives"], found["min_score"]) == (len(inside), hits, min(r[2] for r in inside))
            assert found["rate"] == pytest.approx(hits / len(inside))
            assert found["captured"] == (pytest.approx(reached / total) if total else None)
            assert found["lift"] == (pytest.approx(hits / len(inside) / (total / len(own))) if total else None)
    assert not got


@pytest.mark.parametrize("partitions", [1, 7])
def test_calibration_is_the_closest_rising_function(spark, partitions):
    """Compared with the max-min form of monotone regression over all ranges of scores."""
    rng = random.Random(partitions)
    rows = [(v, s / 30, int(rng.random() < s / 45 + 0.1)) for v in ("a", "b") for s in rng.choices(range(30), k=300)] + [("c", 0.5, 0), ("d", 0.1, 1), ("d", 0.2, 0)]
    got = calibration(spark.createDataFrame(rows, "version string, score double, y int"), "version", "score", partitions=partitions).collect()
    for version in "abcd":
        own = [r for r in rows if r[0] == version]
        steps = sorted((r for r in got if r["version"] == version), key=lambda r: r["min_score"])
        assert all(a["probability"] < b["probability"] and a["max_score"] < b["min_score"] for a, b in zip(steps, steps[1:]))
        scores = sorted({s for _, s, _ in own})
        share = lambda low, high: (sum(y for _, s, y in own if low <= s <= high) / sum(low <= s <= high for _, s, _ in own))
        for s in scores:
            step = next(r for r in steps if r["min_score"] <= s <= r["max_score"])
            assert step["probability"] == pytest.approx(max(min(share(a, b) for b in scores if b >= s) for a in scores if a <= s))
        assert sum(r["n"] for r in steps) == len(own) and sum(r["positives"] for r in steps) == sum(y for *_, y in own)


def test_areas_of_small_groups(spark):
    """Versions that share no row, one class only, or fewer than two positives."""
    rows = [("a", i, i / 10, i % 2) for i in range(10)] + [("b", i, 0.5, 0) for i in range(20, 25)] + [("c", i, i / 10, int(i == 3)) for i in range(6)]
    got = {(r["version"], r["other"]): r for r in compare_areas(spark.createDataFrame(rows, "version string, id long, score double, y int"), "version", "score", "id").collect()}
    assert set(got) == {("a", None), ("b", None), ("c", None), ("a", "c")}
    assert got["a", None]["auc"] == pytest.approx(0.6) and got["a", None]["low"] < 0.6 < got["a", None]["high"]
    assert (got["b", None]["auc"], got["b", None]["value"], got["b", None]["n"]) == (None, None, 5)
    assert got["c", None]["auc"] == pytest.approx(0.6) and got["c", None]["low"] is None
