"""Text quality from weak labels.

Simple heuristics vote on every document: good, bad, or no opinion. How often each of them is
right is not known; expectation-maximisation estimates it from how their votes agree over
the whole corpus, which gives each pattern of votes a probability of being good text. Those
probabilities then train a linear scorer of hashed features, which judges by the text itself
and also where the heuristics have no opinion.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fraudscope.llm.columns import texts_of
from fraudscope.llm.sampling import about

KEEP = 0.1  # least probability of a text worth keeping: only clearly bad text goes
GOOD, BAD, NONE = "+", "-", "0"
BUCKETS = 1024
THIN = 64  # characters
# the shape of a text: letters as a or A, digits as 0, white space as a space, other marks as they are
SHAPE = bytes(
    0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x41 if 0x41 <= b <= 0x5A else 0x30 if 0x30 <= b <= 0x39 else 0x20 if b <= 0x20 else b
    for b in range(256)
)
ROUGH = bytes(b if b in b"aA0 " else 0x2E if b in b".,;:!?'\"-()" else 0x23 for b in range(256))


def vote(value: float, good: float, bad: float) -> str:
    """Good at or below one bound, bad at or above the other, no opinion between them."""
    return GOOD if value <= good else BAD if value >= bad else NONE


def votes(text: str) -> str:
    """One vote a heuristic, in order: marks, odd marks, capitals, bare marks, repeats, variety, sentences."""
    words = text.split()
    if len(words) < 3:
        return NONE * 7
    n, shape = len(words), text.encode("utf-8", "replace").translate(SHAPE)
    rough = shape.translate(ROUGH)
    small, capital, odd = (rough.count(x) for x in (b"a", b"A", b"#"))
    marks = odd + rough.count(b".")
    ends = rough.count(b". ") + rough.endswith(b".")
    return "".join(
        (
            vote(marks / n, 0.4, 1.0),
            vote(odd / n, 0.03, 0.15),
            vote(capital / max(1, small + capital), 0.15, 0.4),
            vote(rough.count(b" # ") / n, 0.01, 0.1),
            vote(sum(map(eq, words, words[1:])) / n, 0.05, 0.2),
            vote(1 - len(set(words)) / n, 0.5, 0.8),
            vote(abs(math.log(max(ends, 0.1) / n / 0.12)), 1.2, 2.0) if n >= 20 else NONE,
        )
    )


def features(text: str) -> np.ndarray:
    """Shares of hashed three-character shapes, and last the share of words that repeat the one before.

    ``THIN`` is added to every length, so a text of a few words is hardly judged by them.
    """
    out = np.zeros(BUCKETS + 1)
    points = np.frombuffer(text.encode("utf-8", "replace").translate(SHAPE), np.uint8).astype(np.uint32)
    if len(points) >= 3:
        codes = (points[:-2] * np.uint32(9_973) + points[1:-1] * np.uint32(127) + points[2:]) * np.uint32(2_654_435_761)
        out[:-1] = np.bincount(codes >> np.uint32(22), minlength=BUCKETS) / (len(codes) + THIN)
    words = text.split()
    out[-1] = sum(map(eq, words, words[1:])) / (len(words) + THIN / 8)
    return out


@F.arrow_udf(StringType())
def heuristic_votes(texts: pa.Array) -> pa.Array:
    return pa.array([votes(text) for text in texts_of(texts)], pa.string())


def posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of good text for every pattern of votes.

    Starts from the share of good votes and alternates between the heuristics' accuracies
    and the probabilities they imply, taking heuristics as independent given the truth.
    """
    if not patterns:
        return {}
    names = list(patterns)
    weight = np.array([patterns[p] for p in names], float)
    seen = np.array([[[c == v for v in (GOOD, BAD, NONE)] for c in p] for p in names], float)
    good = np.array([0.9 if BAD not in p else 0.1 if p.count(BAD) > 1 else 0.4 for p in names])
    for _ in range(rounds):
        chance = []
        for side in (good, 1 - good):
            mass = weight * side
            rates = (np.einsum("p,phv->hv", mass, seen) + 1) / (mass.sum() + 3)
            chance.append(np.log((mass.sum() + 1) / (weight.sum() + 2)) + np.einsum("phv,hv->p", seen, np.log(rates)))
        good = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -50, 50)))
    return dict(zip(names, good.tolist()))


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability of good text; an empty one has none."""
        if not text or text.isspace():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(features(text) @ self.weights + self.bias, -50, 50))))


def fit_scorer(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 8_000) -> Scorer:
    """Fit the vote model on all documents and the linear scorer on about ``sample`` of them."""
    counts = docs.groupBy(heuristic_votes(F.col(text)).alias("votes")).count().collect()  # 3 ** 7 patterns at most
    good = posteriors({row["votes"]: row["count"] for row in counts})

    @F.arrow_udf("struct<good: double, features: array<double>>")
    def examples(texts: pa.Array) -> pa.Array:
        values = texts_of(texts)
        known = pa.array([good[votes(v)] for v in values], pa.float64())
        return pa.StructArray.from_arrays([known, pa.array([features(v) for v in values], pa.list_(pa.float64()))], ["good", "features"])

    rows = about(docs.select(key, text), key, sample).select(examples(F.col(text)).alias("e")).select("e.*")
    sides = F.explode(F.array(*[F.struct(F.lit(y).alias("label"), w.alias("weight")) for y, w in ((1.0, F.col("good")), (0.0, 1 - F.col("good")))]))
    train = rows.select(array_to_vector("features").alias("features"), sides.alias("s")).select("features", "s.*").where("weight > 0.01").cache()
    try:
        if train.select("label").distinct().count() < 2:  # nothing to tell apart: all as the votes say
            only = train.first()
            return Scorer(np.zeros(BUCKETS + 1), 5.0 if only is None or only["label"] else -5.0)
        model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(train)
    finally:
        train.unpersist()
    return Scorer(model.coefficients.toArray(), model.intercept)


def score_quality(text: Column, scorer: Scorer) -> Column:
    """Probability from 0 to 1 that a text is good; 0 for null, empty and blank texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([scorer.score(value) for value in texts_of(texts)], pa.float64())

    return score(text)
