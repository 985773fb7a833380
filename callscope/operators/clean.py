"""Cleaning steps, each a fitted model: learn small statistics in a few passes, then apply
them as one projection (and at most one filter) that Spark fuses into a single stage.

Fitting returns plain Python values (a mean per column, a mode per column, a decision per
column), so the same fitted steps can be learned on one set of rows and applied to another,
e.g. learned on training rows only and applied to training and test rows alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.concurrency import in_parallel
from callscope.columns import CATEGORICAL, NUMERIC, POLICY_ORDER, SENTINEL, SENTINEL_THRESHOLD
from callscope.functions.expressions import col, is_sentinel
from callscope.operators.profile import modes, numeric_stats, value_counts, winners


@dataclass
class MeanFill:
    """Numeric columns widened to double, NULL replaced by the column mean (not rounded)."""

    means: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: F.coalesce(col(c).cast("double"), F.lit(m).cast("double")) for c, m in self.means.items()})


def fit_mean_fill(df: DataFrame, columns: Sequence[str] = NUMERIC) -> MeanFill:
    """Means of the non-NULL values, all columns in one aggregate. NaN is not treated as missing."""
    row = df.agg(*[F.avg(col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).collect()[0]
    return MeanFill({c: row[f"m{i}"] for i, c in enumerate(columns)})


@dataclass
class ModeFill:
    """Categorical NULLs replaced by the column's most frequent non-NULL value."""

    modes: dict[str, str | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(col(c), F.lit(m).cast("string"))
                               for c, m in self.modes.items() if m is not None})


def fit_mode_fill(df: DataFrame, columns: Sequence[str] = CATEGORICAL) -> ModeFill:
    """Modes from one grouped frequency pass; ties go to the smallest value, 'unknown' may win."""
    if not columns:
        return ModeFill({})
    found = {r["column"]: r["mode"] for r in modes(value_counts(df, columns)).collect()}
    return ModeFill({c: found.get(c) for c in columns})


@dataclass
class PolicyStep:
    position: int
    column: str
    unknown_count: int
    action: str
    replacement: str | None
    rows_after: int


@dataclass
class SentinelPolicy:
    """Per column, in order: no placeholder -> nothing; fewer than the threshold -> drop those
    rows (NULL rows go with them, as an inequality filter removes NULL); otherwise replace the
    placeholder with the column's winning value."""

    steps: list[PolicyStep]
    sentinel: str = SENTINEL
    keep_nulls: bool = False

    def transform(self, df: DataFrame) -> DataFrame:
        for s in self.steps:
            if s.action == "drop":
                keep = col(s.column) != F.lit(self.sentinel)
                df = df.filter(F.coalesce(keep, F.lit(True)) if self.keep_nulls else keep)
        replace = {s.column: F.when(col(s.column) == F.lit(self.sentinel),
                                    F.lit(s.replacement).cast("string")).otherwise(col(s.column))
                   for s in self.steps if s.action == "replace"}
        return df.withColumns(replace) if replace else df

    def report(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(s.position, s.column, s.unknown_count, s.action, s.replacement, s.rows_after) for s in self.steps],
            "position int, column string, unknown_count bigint, action string, replacement string, rows_after bigint")


def signature_counts(df: DataFrame, columns: Sequence[str], sentinel: str = SENTINEL) -> tuple[np.ndarray, np.ndarray]:
    """Rows per signature: for each column, 0 = other value, 1 = placeholder, 2 = NULL.

    One grouped pass; the result has at most 3^k rows for k columns (59,049 for ten),
    whatever the number of input rows. Returns (states matrix, row counts).
    """
    state = [F.when(col(c).isNull(), F.lit(2)).when(is_sentinel(col(c), sentinel), F.lit(1)).otherwise(F.lit(0))
             for c in columns]
    code = sum((s.cast("bigint") * F.lit(3 ** i) for i, s in enumerate(state)), F.lit(0).cast("bigint"))
    table = df.groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("n")).collect()
    codes = np.array([r["code"] for r in table], dtype=np.int64)
    counts = np.array([r["n"] for r in table], dtype=np.int64)
    return (codes[:, None] // (3 ** np.arange(len(columns), dtype=np.int64))) % 3, counts


def fit_sentinel_policy(df: DataFrame, columns: Sequence[str] = POLICY_ORDER, sentinel: str = SENTINEL,
                        threshold: int = SENTINEL_THRESHOLD, keep_nulls: bool = False,
                        exclude_missing: bool = False,
                        signatures: tuple[np.ndarray, np.ndarray] | None = None) -> SentinelPolicy:
    """Learn the sequential placeholder policy in two passes, however many columns drop rows.

    The policy is sequential: a column's count is taken on the rows that earlier drops left.
    Whether a row survives a drop depends only on whether its value is the placeholder, NULL
    or other. Pass 1 (``signature_counts``) counts rows per signature of those states;
    replaying the policy on that bounded table gives every column's exact count at its
    turn. Pass 2 counts values of the replaced columns on the rows alive at each one's turn,
    in one grouped aggregate, to pick the replacements. ``signatures`` may be given when
    pass 1 was already run (e.g. concurrently with other statistics).

    ``keep_nulls`` makes a drop remove only placeholder rows (by default NULL rows go too,
    as an inequality filter removes them); ``exclude_missing`` picks replacements among
    real values only (by default the placeholder and NULL are candidates too).
    """
    columns = list(columns)
    states, counts = signatures if signatures is not None else signature_counts(df, columns, sentinel)
    alive = np.ones(len(counts), dtype=bool)
    drops: list[str] = []
    plan: list[tuple[str, int, str, list[str], int]] = []
    for j, c in enumerate(columns):
        n_sentinel = int(counts[alive & (states[:, j] == 1)].sum())
        if n_sentinel == 0:
            action, before = "none", []
        elif n_sentinel < threshold:
            action, before = "drop", []
            alive &= (states[:, j] != 1) if keep_nulls else (states[:, j] == 0)
        else:
            action, before = "replace", list(drops)
        if action == "drop":
            drops.append(c)
        plan.append((c, n_sentinel, action, before, int(counts[alive].sum())))

    replaced: dict[str, str | None] = {}
    to_replace = [(c, before) for c, _, action, before, _ in plan if action == "replace"]
    if to_replace:
        entries = []
        for c, before in to_replace:
            alive_then = F.lit(True)
            for d in before:
                alive_then = alive_then & F.coalesce(col(d) != F.lit(sentinel), F.lit(keep_nulls))
            if exclude_missing:
                alive_then = alive_then & F.coalesce(col(c) != F.lit(sentinel), F.lit(False))
            entries.append(F.when(alive_then, F.struct(F.lit(c).alias("column"), col(c).alias("value"))))
        pairs = df.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
        counts_df = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        replaced = {r["column"]: r["winner"] for r in winners(counts_df).collect()}
    steps = [PolicyStep(j + 1, c, n, action, replaced.get(c) if action == "replace" else None, after)
             for j, (c, n, action, _, after) in enumerate(plan)]
    return SentinelPolicy(steps, sentinel, keep_nulls)


def fill_states(states: np.ndarray, columns: Sequence[str], fills: dict[str, str | None],
                sentinel: str = SENTINEL) -> np.ndarray:
    """Signature states after a NULL fill: a NULL takes the state of its column's fill value."""
    out = states.copy()
    for j, c in enumerate(columns):
        value = fills.get(c)
        if value is not None:
            out[out[:, j] == 2, j] = 1 if value == sentinel else 0
    return out


@dataclass
class OutlierReplace:
    """Values strictly outside mean +- k sample deviations become the mean; one pass, no
    recomputation; values on a bound and NULLs stay; a NULL deviation leaves the column."""

    stats: dict[str, tuple[float | None, float | None, float | None, float | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (mean, std, lo, hi) in self.stats.items():
            x = col(c).cast("double")
            out[c] = x if std is None else F.when((x < F.lit(lo)) | (x > F.lit(hi)), F.lit(mean)).otherwise(x)
        return df.withColumns(out)

    def bounds(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(c, *v) for c, v in self.stats.items()],
            "column string, mean double, stddev double, lower double, upper double")


def fit_outlier_replace(df: DataFrame, columns: Sequence[str] = NUMERIC, k: float = 3.0) -> OutlierReplace:
    """Mean and sample deviation of every column in one aggregate, outliers included."""
    stats = {}
    for r in numeric_stats(df, columns).collect():
        mean, std = r["mean"], r["stddev"]
        lo = None if std is None else mean - k * std
        hi = None if std is None else mean + k * std
        stats[r["column"]] = (mean, std, lo, hi)
    return OutlierReplace({c: stats[c] for c in columns})


@dataclass
class Cleaning:
    """The full recipe: mean fill, mode fill, placeholder policy and, optionally, outliers."""

    mean_fill: MeanFill
    mode_fill: ModeFill
    policy: SentinelPolicy
    outliers: OutlierReplace | None = field(default=None)

    def transform(self, df: DataFrame, with_outliers: bool = True) -> DataFrame:
        out = self.policy.transform(self.mode_fill.transform(self.mean_fill.transform(df)))
        if with_outliers and self.outliers is not None:
            out = self.outliers.transform(out)
        return out


def fit_cleaning(df: DataFrame, outliers: bool = False, numeric: Sequence[str] = NUMERIC,
                 categorical: Sequence[str] = CATEGORICAL, policy_order: Sequence[str] = POLICY_ORDER,
                 sentinel: str = SENTINEL, threshold: int = SENTINEL_THRESHOLD) -> Cleaning:
    """Fit each step on the output of the previous ones, as the recipe applies them.

    ``df`` is scanned four or five times (means, modes, policy signatures, replacement
    counts, outlier statistics), so pass a materialized table.
    """
    # The mean fill touches only numeric columns and the mode fill turns a NULL into a known
    # value, so means, modes and placeholder signatures are all counted on the input rows at
    # the same time; the signatures are then adjusted for the fill.
    mean_fill, mode_fill, (states, counts) = in_parallel(
        lambda: fit_mean_fill(df, numeric), lambda: fit_mode_fill(df, categorical),
        lambda: signature_counts(df, policy_order, sentinel))
    filled = mode_fill.transform(mean_fill.transform(df))
    states = fill_states(states, policy_order, mode_fill.modes, sentinel)
    policy = fit_sentinel_policy(filled, policy_order, sentinel, threshold, signatures=(states, counts))
    cleaning = Cleaning(mean_fill, mode_fill, policy)
    if outliers:
        cleaning.outliers = fit_outlier_replace(policy.transform(filled), numeric)
    return cleaning
