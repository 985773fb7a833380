"""Toxicity scores from weak supervision.

Many simple voters look at a text: each knows one word stem or one pattern. Stems come from a short
word list and from labelled texts, where they must occur in toxic texts among varying words. A
generative label model estimates how often each voter fires on toxic and on clean texts, and gives
voters that fire together a smaller say. A linear classifier is then fitted to the labels that this
model finds likely, and scores every text.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.common import stored

#: Common insults, as a start where labels are few.
INSULTS = ("idiot", "moron", "stupid", "loser", "pathetic", "worthless", "disgusting", "scum", "trash", "clown",
           "imbecile", "bastard", "dumbass", "asshole", "bitch")
STEM_LENGTHS = (4, 5, 6)
#: Toxic texts that a stem must occur in; of the many stems, some occur in fewer by chance alone.
MIN_TEXTS = 5
#: Most labelled texts that the classifier is fitted to, but for those of rare stems.
MOST_TEXTS = 20_000
#: Texts that the classifier sees of a stem at least, as far as there are so many.
RARE_TEXTS = 20
PATTERNS = {"shouts": re.compile(r"\b[A-Z]{4,}!"), "exclaims": re.compile(r"!{3}|\?!")}


@lru_cache(maxsize=2)
def _automaton(stems: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, stem in enumerate(stems):
        automaton.add_word(stem, (number, len(stem)))
    automaton.make_automaton()
    return automaton


def votes(text: str, stems: tuple[str, ...]) -> dict[int, set[int]]:
    """Voters that fire on a text, each with a hash of every word before a hit. Stems count at
    the start of words, in any case; patterns are numbered after the stems."""
    found, lower = defaultdict(set), text.lower()
    if stems:
        for end, (number, size) in _automaton(stems).iter(lower):
            start = end - size + 1
            if not start or not lower[start - 1].isalpha():
                found[number].add(zlib.crc32(lower[max(0, start - 12):start].encode()))
    for number, pattern in enumerate(PATTERNS.values(), len(stems)):
        if pattern.search(text):
            found[number].add(0)
    return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Fired(NamedTuple):
    """Which voters fire on which texts, as parallel lists; most voters are silent on most texts."""

    text: np.ndarray
    voter: np.ndarray
    texts: int
    voters: int

    def by_voter(self, of_text: np.ndarray) -> np.ndarray:
        """Sum of the texts' values over the texts that each voter fires on."""
        return np.bincount(self.voter, of_text[self.text], self.voters)

    def by_text(self, of_voter: np.ndarray) -> np.ndarray:
        """Sum of the voters' values over the voters that fire on each text."""
        return np.bincount(self.text, of_voter[self.voter], self.texts)

    def without_silent(self, speaks: np.ndarray) -> Fired:
        """Only the voters that ``speaks`` marks, numbered anew."""
        kept = speaks[self.voter]
        return Fired(self.text[kept], (np.cumsum(speaks) - 1)[self.voter[kept]], self.texts, int(speaks.sum()))

    def others_alike(self, given: np.ndarray) -> np.ndarray:
        """For each voter the sum of its positive correlations within the classes, itself included."""
        total, toxic = self.by_voter(np.ones(self.texts)), self.by_voter(given)
        sides = [(n, max(size, 1)) for n, size in ((toxic, given.sum()), (total - toxic, self.texts - given.sum()))]
        scale = np.sqrt(np.maximum(total - sum(n * n / size for n, size in sides), 0)) + 1e-9
        voters = np.split(self.voter[np.argsort(self.text, kind="stable")], np.cumsum(np.bincount(self.text, minlength=self.texts))[:-1])
        fires_on = np.split(self.text[np.argsort(self.voter, kind="stable")], np.cumsum(np.bincount(self.voter, minlength=self.voters))[:-1])
        alike = np.ones(self.voters)
        for voter, texts in enumerate(fires_on):
            if len(texts):
                together = np.bincount(np.concatenate([voters[t] for t in texts]), minlength=self.voters)
                by_chance = sum(n[voter] * n / size for n, size in sides)
                alike[voter] = np.clip((together - by_chance) / (scale[voter] * scale), 0, 1).sum()
        return alike


def likely_labels(fired: Fired, given: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, by a generative model of voters and given labels.

    Given labels are one more voter, right in 95 of 100 cases. Voters are independent given the
    class but for their correlation: one that agrees with n others counts 1 / (1 + n).
    """
    likely = 0.9 * given + 0.05
    say = 1 / np.maximum(fired.others_alike(given), 1)
    for _ in range(rounds):
        prior = likely.mean().clip(0.01, 0.99)
        toxic = (fired.by_voter(likely) + 1) / (likely.sum() + 2)
        clean = (fired.by_voter(1 - likely) + 0.1) / ((1 - likely).sum() + 2)
        # A voter that stays silent says nothing.
        evidence = fired.by_text(say * np.log(toxic / clean))
        likely = sigmoid(np.log(prior / (1 - prior)) + evidence + np.log(19) * (2 * given - 1))
    return likely


def conjugate_gradients(product: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, diagonal: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Solve ``product``(x) = ``wanted`` for a positive definite matrix with the given diagonal."""
    x, rest = np.zeros(len(wanted)), wanted
    scaled = way = rest / diagonal
    for _ in range(rounds):
        turned, size = product(way), rest @ scaled
        if size <= 1e-24 * max(wanted @ (wanted / diagonal), 1e-300):
            break
        length = size / (way @ turned)
        x, rest = x + length * way, rest - length * turned
        scaled = rest / diagonal
        way = scaled + (rest @ scaled) / size * way
    return x


def fit_linear(fired: Fired, likely: np.ndarray, penalty: float = 0.001, rounds: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method, as (weights, intercept)."""
    ridge = np.r_[np.full(fired.voters, penalty), 1e-6]
    ahead = lambda w: fired.by_text(w[:-1]) + w[-1]
    back = lambda of_text: np.r_[fired.by_voter(of_text), of_text.sum()]

    def loss(w: np.ndarray) -> float:
        z = ahead(w)
        return float(np.logaddexp(0, z).sum() - likely @ z + ridge @ w ** 2 / 2)

    weights = np.zeros(fired.voters + 1)
    for _ in range(rounds):
        p = sigmoid(ahead(weights))
        curve, slope = p * (1 - p), back(likely - p) - ridge * weights
        step = conjugate_gradients(lambda w: back(curve * ahead(w)) + (ridge + 1e-9) * w, slope, back(curve) + ridge + 1e-9)
        before, size = loss(weights), 1.0
        while size > 1e-4 and loss(weights + size * step) > before:
            size /= 2
        weights += size * step
        if np.abs(size * step).max() < 1e-5:
            break
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Voters with their weights; scores a text from 0 to 1."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def score_text(self, text: str) -> float:
        return float(sigmoid(np.float64(self.intercept + sum(self.weights[v] for v in votes(text, self.stems)))))

    def score(self, text: Column) -> Column:
        """Score of each whole text; NULL counts as empty."""
        def run(texts: pa.Array) -> pa.Array:
            return pa.array([self.score_text(value.as_py() or "") for value in texts], pa.float64())
        return F.arrow_udf(run, "double")(text)


def candidate_stems(texts: DataFrame, given: DataFrame) -> dict[str, int]:
    """All word beginnings that occur mainly in toxic texts, the most frequent first, each with the
    number of labelled texts that hold it.

    ``texts`` has (hash, text) and ``given`` the label of each hash, so equal texts count once. Only
    the distinct beginnings of a text's words are shuffled.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= STEM_LENGTHS[0])
    longest = F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, STEM_LENGTHS[-1])))
    begun = texts.select("hash", F.array_join(longest, " ").alias("words")).groupBy("hash").agg(F.first("words").alias("words"))
    stems = F.array_distinct(F.flatten(F.transform(F.split("words", " "), lambda w: F.array(*[F.substring(w, 1, n) for n in STEM_LENGTHS]))))
    counted = begun.where("words != ''").join(given, "hash").select(F.explode(stems).alias("stem"), "toxic").groupBy("stem").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    chosen = counted.where(f"bad >= {MIN_TEXTS} and bad >= 0.8 * n").orderBy(F.col("bad").desc(), "stem")
    return {row["stem"]: row["n"] for row in chosen.collect()}


def fit(texts: DataFrame, labels: DataFrame | None = None, most_texts: int = MOST_TEXTS) -> ToxicityModel:
    """Fit voters and classifier to ``texts`` (text, toxic 0 or 1), or to ``texts`` (doc_id, text)
    with their ``labels`` (doc_id, toxic). Rows with a NULL are left out, and equal texts count once.

    Stems are counted over all labelled texts. The label model and the classifier see the votes on
    about ``most_texts`` of them, chosen by a hash of the text, and on RARE_TEXTS more for each stem
    that is too rare to occur in those. Labels play no part in the choice. Without labels the word
    list alone decides.
    """
    texts = texts.where("text is not null").withColumn("hash", F.xxhash64("text"))
    given = texts if labels is None else texts.select("doc_id", "hash").join(labels, "doc_id")
    given = stored(given.where("toxic in (0, 1)").groupBy("hash").agg(F.max(F.col("toxic").cast("int")).alias("toxic")), "text-labels")
    texts = texts.select("hash", "text")
    counts = candidate_stems(texts, given)
    stems = tuple(dict.fromkeys([*INSULTS, *counts]))
    share = most_texts / max(given.count(), 1)
    shares = [RARE_TEXTS / counts[s] if s in counts else 0 for s in stems] + [0] * len(PATTERNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, text in zip(batch["hash"].to_pylist(), batch["text"]):
                found = votes(text.as_py(), stems)
                if number / 2 ** 64 + 0.5 <= max([share, *(shares[v] for v in found)]):
                    rows.append((number, [f"{v}:{h}" for v, seen in found.items() for h in seen]))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.string()))],
                                             ["hash", "hits"])

    voted = texts.mapInArrow(run, "hash long, hits array<string>").groupBy("hash").agg(F.first("hits").alias("hits"))
    sample = sorted(voted.join(given, "hash").collect(), key=lambda row: row["hash"])
    given = np.array([row["toxic"] for row in sample], float)
    contexts = defaultdict(set), defaultdict(set)
    for row in sample:
        for voter, seen in (hit.split(":") for hit in row["hits"]):
            contexts[row["toxic"]][int(voter)].add(seen)
    # Words of a text that merely has many copies always follow the same words.
    kept: list[int] = []
    begun: dict[str, list[int]] = defaultdict(list)
    for n in sorted(range(len(stems)), key=lambda n: (stems[n] not in INSULTS, len(stems[n]), n)):
        # A stem must add contexts to those of kept voters that begin alike.
        alike = [k for k in begun[stems[n][:STEM_LENGTHS[0]]] if stems[k].startswith(stems[n]) or stems[n].startswith(stems[k])]
        new = contexts[1][n].difference(*(contexts[1][k] for k in alike))
        if stems[n] in INSULTS or len(new) >= max(MIN_TEXTS, 4 * len(contexts[0][n])):
            kept.append(n)
            begun[stems[n][:STEM_LENGTHS[0]]].append(n)
    column = {n: i for i, n in enumerate([*kept, *range(len(stems), len(stems) + len(PATTERNS))])}
    # The word list's own experience: each insult alone in a toxic text, and as many clean texts.
    start = [n for n in kept if stems[n] in INSULTS]
    hits = {(i, column[n]) for i, row in enumerate(sample) for hit in row["hits"] if (n := int(hit.split(":")[0])) in column}
    hits |= {(i, column[n]) for i, n in enumerate(start, len(sample))}
    text, voter = np.array(sorted(hits), np.int64).reshape(-1, 2).T
    fired = Fired(text, voter, len(sample) + 2 * len(start), len(column))
    given = np.r_[given, np.ones(len(start)), np.zeros(len(start))]
    likely = likely_labels(fired, given)
    # A voter can speak for toxicity or say nothing.
    speaks = fired.by_voter(likely) / likely.sum() > 2 * fired.by_voter(1 - likely) / (1 - likely).sum()
    weights = np.zeros(len(column))
    weights[speaks], intercept = fit_linear(fired.without_silent(speaks), likely)
    return ToxicityModel(tuple(stems[n] for n in kept), tuple(weights.tolist()), intercept)
