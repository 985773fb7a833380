"""Hand-computable cases for cleaning, profiling, features and metrics."""

import math

import pytest
from pyspark.sql import functions as F

from callscope.operators import profile as P
from callscope.operators.clean import fit_mean_fill, fit_mode_fill, fit_outlier_replace, fit_sentinel_policy
from callscope.operators.features import fit_category_codes, fit_min_max, keyed_split, row_index
from callscope.operators.history import field_changes
from callscope.operators.metrics import binary_report, confusion, roc_auc
from callscope.operators.models import fit_logistic
from callscope.sources.tables import current_contacts, latest_of_each


def test_integer_mean_is_not_rounded(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    out = fit_mean_fill(df, ["x"]).transform(df)
    assert sorted(r.x for r in out.collect()) == [1.0, 1.5, 2.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    assert [r.x for r in fit_mean_fill(df, ["x"]).transform(df).collect()] == [None, None]


def test_mode_ignores_null_and_breaks_ties_by_value(spark):
    rows = [("a",), ("a",), ("b",), ("b",), ("c",), ("c",), (None,), (None,), (None,)]
    df = spark.createDataFrame(rows, "x string")
    fill = fit_mode_fill(df, ["x"])
    assert fill.modes == {"x": "a"}
    assert sorted(r.x for r in fill.transform(df).collect()).count("a") == 5


def test_codes_rank_by_count_then_value(spark):
    df = spark.createDataFrame([(v,) for v in "bacc ba".replace(" ", "")], "x string")
    coded = fit_category_codes(df, ["x"]).transform(df)
    assert {r.x: r.x_index for r in coded.collect()} == {"a": 0.0, "b": 1.0, "c": 2.0}


def test_codes_of_columns_with_many_values(spark):
    df = spark.range(4000).select(F.format_string("v%04d", F.col("id") % 1500).alias("x"), F.when(F.col("id") % 3 > 0, "z").alias("default"))
    coded = fit_category_codes(df, ["x", "default"]).transform(df)
    codes = {r["x"]: r["x_index"] for r in coded.collect()}
    assert codes == {f"v{i:04d}": float(i) for i in range(1500)}
    assert {(r["default"], r["default_index"]) for r in coded.collect()} == {("z", 0.0), (None, None)}


def test_current_contacts_sort_after_their_only_shuffle(spark, capsys):
    deliveries = spark.createDataFrame([(1, 5, "old"), (1, 6, "new"), (2, 5, "only")], "contact_id long, loaded_at int, job string")
    latest = current_contacts(deliveries)
    latest.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Sort" in plan.split("Exchange")[0] and "Sort" not in plan.split("Exchange")[1]
    assert sorted(r.job for r in latest.collect()) == ["new", "only"]


def test_row_index_counts_rows_that_finish_leaves(spark):
    rows = [(i, t, f"{i}-{t}") for i in [None, *range(40)] for t in range(3)]
    deliveries = spark.createDataFrame(rows, "contact_id long, loaded_at int, job string").repartition(5)
    indexed = row_index(deliveries, ["contact_id"], finish=lambda df: latest_of_each(df).filter("job != '7-2'"))
    expected = [f"{i}-2" for i in [None, *range(40)] if i != 7]
    assert [(r.row_index, r.job) for r in indexed.orderBy("row_index").collect()] == list(enumerate(expected))


def test_readers_of_a_row_index_scan_its_rows_once(spark, capsys):
    indexed = row_index(spark.createDataFrame([(3,), (None,), (1,)], "contact_id long"), ["contact_id"])
    indexed.explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    assert len([line for line in scans if "_offset" not in line]) == 1
    assert sorted(tuple(r) for r in indexed.select("row_index", "contact_id").collect()) == [(0, None), (1, 1), (2, 3)]


@pytest.mark.parametrize("sentinels,rows,action", [(0, 200, "none"), (1, 200, "drop"), (99, 200, "drop"),
                                                   (100, 300, "replace")])
def test_policy_threshold(spark, sentinels, rows, action):
    df = spark.createDataFrame([("a",)] * 200 + [("unknown",)] * sentinels, "x string")
    policy = fit_sentinel_policy(df, ["x"])
    out = policy.transform(df).collect()
    assert len(out) == rows and {r.x for r in out} == {"a"}
    assert policy.steps[0].action == action


def test_policy_column_order_matters(spark):
    rows = [("a", "a")] * 200 + [("a", "unknown")] * 99 + [("unknown", "unknown")]
    df = spark.createDataFrame(rows, "p string, q string")
    assert fit_sentinel_policy(df, ["p", "q"]).transform(df).count() == 200
    assert fit_sentinel_policy(df, ["q", "p"]).transform(df).count() == 299


def test_drop_removes_null_rows_too(spark):
    df = spark.createDataFrame([("a",), ("unknown",), (None,)], "x string")
    assert [r.x for r in fit_sentinel_policy(df, ["x"]).transform(df).collect()] == ["a"]


def test_sentinel_that_wins_changes_nothing(spark):
    df = spark.createDataFrame([("unknown",)] * 100 + [("a",)] * 5, "x string")
    policy = fit_sentinel_policy(df, ["x"])
    assert policy.steps[0].replacement == "unknown"
    assert sorted(r.x for r in policy.transform(df).collect()).count("unknown") == 100


def naive_policy(rows, columns, sentinel="unknown", threshold=100):
    """Column-by-column model of the policy, counting at each turn."""
    rows = [dict(r) for r in rows]
    for c in columns:
        n = sum(1 for r in rows if r[c] == sentinel)
        if 0 < n < threshold:
            rows = [r for r in rows if r[c] is not None and r[c] != sentinel]
        elif n >= threshold:
            counts = {}
            for r in rows:
                counts[r[c]] = counts.get(r[c], 0) + 1
            winner = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0][0]
            for r in rows:
                if r[c] == sentinel:
                    r[c] = winner
    return rows


def test_batched_policy_equals_sequential_model(spark):
    import random
    rng = random.Random(7)
    values = ["a", "b", "unknown", None]
    for trial in range(3):
        weights = [rng.random() for _ in values]
        rows = [tuple(rng.choices(values, weights=weights)[0] for _ in range(3)) for _ in range(600)]
        df = spark.createDataFrame(rows, "p string, q string, r string")
        got = sorted((tuple(r) for r in fit_sentinel_policy(df, ["p", "q", "r"], threshold=60).transform(df).collect()),
                     key=repr)
        want = sorted((tuple(r.values()) for r in naive_policy([r.asDict() for r in df.collect()], ["p", "q", "r"],
                                                                 threshold=60)), key=repr)
        assert got == want


def test_outlier_replaced_by_mean(spark):
    df = spark.createDataFrame([(0.0,)] * 10 + [(11.0,)], "x double")
    model = fit_outlier_replace(df, ["x"])
    assert model.stats["x"][3] == pytest.approx(10.949874, abs=1e-6)
    assert sorted(r.x for r in model.transform(df).collect())[-1] == pytest.approx(1.0)


def test_value_on_bound_stays(spark):
    df = spark.createDataFrame([(0.0,)] * 17 + [(-3.0,), (3.0,)], "x double")
    assert sorted(r.x for r in fit_outlier_replace(df, ["x"]).transform(df).collect()) == [-3.0] + [0.0] * 17 + [3.0]


def test_histogram_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)] + [(None,)], "x double")
    rows = sorted(P.histogram(df, ["x"]).collect(), key=lambda r: r.bin)
    assert [r.n for r in rows] == [1] * 9 + [2]


def test_constant_histogram_is_widened(spark):
    df = spark.createDataFrame([(5.0,)] * 3, "x double")
    rows = sorted(P.histogram(df, ["x"]).collect(), key=lambda r: r.bin)
    assert rows[0].lower == 4.5 and rows[-1].upper == 5.5
    assert [r.n for r in rows] == [0] * 5 + [3] + [0] * 4


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 7.0), (None, 1.0), (4.0, 5.0)], "a double, b double")
    cells = {(r.column_a, r.column_b): r.corr for r in P.correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "b")] == pytest.approx(0.737043, abs=1e-6) and cells[("b", "a")] == cells[("a", "b")]
    assert cells[("a", "a")] == 1.0


def test_constant_column_correlation_and_scaling(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    assert P.label_correlation(df, ["a"], "b").collect()[0].corr is None
    scaled = sorted(r.s for r in fit_min_max(df, ["a", "b"]).transform(df, "s").collect())
    assert scaled == [[0.0, 0.5], [0.5, 0.5], [1.0, 0.5]]


def test_keyed_split_counts(spark):
    ids = spark.range(15000).withColumnRenamed("id", "row_id")
    out = keyed_split(ids, F.col("row_id").cast("string")).filter(F.col("split") == "train")
    row = out.agg(F.count("*").alias("n"), F.sum("row_id").alias("s")).collect()[0]
    assert (row.n, row.s) == (10430, 78277617)


def test_logistic_closed_form(spark):
    rows = [([0.0], 0), ([0.0], 0), ([0.0], 0), ([0.0], 1), ([1.0], 0), ([1.0], 1), ([1.0], 1), ([1.0], 1)]
    df = spark.createDataFrame(rows, "f array<double>, y int")
    model = fit_logistic(df, "f", "y")
    assert model.intercept == pytest.approx(-math.log(3), abs=1e-4)
    assert model.weights[0] == pytest.approx(2 * math.log(3), abs=1e-4)


SCORES = [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.3, 0), (0.2, 1), (0.1, 0), (0.1, 0)]


def test_auc_with_tie(spark):
    df = spark.createDataFrame(SCORES, "score double, y int")
    assert roc_auc(df, "score", "y").collect()[0].auc == pytest.approx(0.78125)
    assert roc_auc(df, "score", "y", partitions=3).collect()[0].auc == pytest.approx(0.78125)


def test_auc_matches_brute_force_by_group(spark):
    import random
    rng = random.Random(3)
    rows = [(g, round(rng.random(), 2), rng.randint(0, 1)) for g in "ab" for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, score double, y int")
    got = {r.g: r.auc for r in roc_auc(df, "score", "y", by=["g"], partitions=5).collect()}
    for g in "ab":
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert got[g] == pytest.approx(want, abs=1e-12)


def test_auc_null_with_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "score double, y int")
    assert roc_auc(df, "score", "y").collect()[0].auc is None


def test_metrics_positive_class(spark):
    df = spark.createDataFrame(SCORES, "score double, y int").withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))
    r = binary_report(df, "y", "prediction", "score").collect()[0]
    assert (r.tp, r.fp, r.tn, r.fn) == (2, 1, 3, 2)
    assert r.accuracy == pytest.approx(5 / 8) and r.precision == pytest.approx(2 / 3)
    assert r.recall == pytest.approx(0.5) and r.f1 == pytest.approx(4 / 7)


def test_no_predicted_positives(spark):
    df = spark.createDataFrame(SCORES, "score double, y int").withColumn("prediction", F.lit(0))
    r = confusion(df).collect()[0]
    assert r.accuracy == 0.5 and r.recall == 0.0 and r.precision is None and r.f1 is None


def test_policy_options_keep_nulls_and_exclude_missing(spark):
    rows = [("a", "x")] * 150 + [("unknown", "x")] * 5 + [(None, "x")] * 3 + [("b", "unknown")] * 120
    df = spark.createDataFrame(rows, "p string, q string")
    default = fit_sentinel_policy(df, ["p", "q"])
    assert default.transform(df).count() == 270
    kept = fit_sentinel_policy(df, ["p", "q"], keep_nulls=True)
    assert kept.transform(df).count() == 273
    # q: 120 placeholders against 150 'x' on the rows left, so 'x' wins.
    assert default.steps[1].replacement == "x"
    rows2 = [("a", "unknown")] * 120 + [("a", "x")] * 100
    df2 = spark.createDataFrame(rows2, "p string, q string")
    assert fit_sentinel_policy(df2, ["p", "q"]).steps[1].replacement == "unknown"
    assert fit_sentinel_policy(df2, ["p", "q"], exclude_missing=True).steps[1].replacement == "x"


def test_field_changes_between_deliveries(spark):
    rows = [
        (1, 10, 100, "a"), (1, 10, 100, "a"),   # an exact repeated delivery
        (1, 20, 120, "a"), (1, 30, 120, None),  # call length corrected, then note cleared
        (2, 10, None, "b"), (2, 20, 50, "b"),   # a missing value filled in
        (3, 10, 5, "c"),                        # a single delivery
    ]
    df = spark.createDataFrame(rows, "id int, t int, duration int, note string")
    got = sorted(tuple(r) for r in field_changes(df, "id", "t", ["duration", "note"]).collect())
    assert got == [(1, 20, 10, "duration", "100", "120"), (1, 30, 20, "note", "a", None),
                   (2, 20, 10, "duration", None, "50")]


def test_correlation_of_values_far_from_zero(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    a = 1e9 + rng.normal(0, 1, 400)
    b = 1e9 + 0.5 * (a - 1e9) + rng.normal(0, 1, 400)
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double").repartition(3)
    keep = [i for i in range(400) if i % 7]
    want = np.corrcoef(a[keep], b[keep])[0, 1]
    got = {(r.column_a, r.column_b): r.corr for r in P.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] == pytest.approx(want, abs=1e-9)
