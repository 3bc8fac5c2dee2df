"""Language of a text by rank-order profiles of its character n-grams.

A profile lists the most frequent one-, two- and three-letter sequences in order. A text is
given the language whose profile differs least from its own: for each sequence of the text,
the distance is how far its rank is from its rank in the profile, or the greatest possible
if the profile lacks it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.llm.columns import texts_of

UNKNOWN = "und"
RANKS = 300
SPACE = 1


def letters(text: str) -> np.ndarray:
    """Code points of the letters in lower case, every run of other characters as one mark."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    plain = (points >= 0x61) & (points <= 0x7A)
    odd = np.flatnonzero(points >= 0xAA)
    if len(odd):
        kinds, where = np.unique(points[odd], return_inverse=True)
        plain[odd] = np.array([chr(c).isalpha() for c in kinds])[where]
    points = np.where(plain, points, SPACE)
    points = np.concatenate(([SPACE], points, [SPACE])).astype(np.uint64)
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != SPACE) | (points[:-1] != SPACE)
    return points[keep]


def frequent(text: str, most: int | None = RANKS) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's n-grams, the most frequent first, ties by code."""
    one = letters(text)
    if len(one) < 2:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    two = one[:-1] << np.uint64(21) | one[1:]
    three = two[:-1] << np.uint64(21) | one[2:]
    grams = np.sort(np.concatenate((one[one != SPACE], two, three)))
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    counts = np.diff(np.concatenate((starts, [len(grams)])))
    order = np.argsort(-counts, kind="stable")[:most]
    return grams[starts[order]], counts[order]


@dataclass
class Profiles:
    """Known n-grams in order of code; for each, the languages that have it and its rank there.

    The entries of n-gram k are those from ``starts[k]`` to ``starts[k + 1]``.
    """

    languages: list[str]
    grams: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    ranks: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        grams, _ = frequent(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        place = np.flatnonzero(self.grams[at] == grams)
        first, sizes = self.starts[at[place]], self.starts[at[place] + 1] - self.starts[at[place]]
        entry = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        steps = np.minimum(np.abs(self.ranks[entry] - np.repeat(place, sizes)), RANKS)
        # an n-gram that a profile lacks is as far off as can be
        closeness = np.bincount(self.holders[entry], RANKS - steps, len(self.languages)) / (len(grams) * RANKS)
        best = int(closeness.argmax())
        return self.languages[best], float(closeness[best])


def fit_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = 2_000) -> Profiles:
    """Profiles of all languages in ``lang``, each from about ``sample`` of its distinct texts.

    Texts are chosen by a hash of their content and count once however often they occur; a
    language with fewer texts gives all it has. A language takes up ``RANKS`` entries here and
    wherever texts are scored.
    """

    @F.arrow_udf("array<struct<gram: bigint, n: bigint>>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts_of(texts):
            grams, counts = frequent(value, None)
            rows.append([{"gram": int(g), "n": int(n)} for g, n in zip(grams, counts)])
        return pa.array(rows, pa.list_(pa.struct([("gram", pa.int64()), ("n", pa.int64())])))

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < sample / F.col("texts")
    chosen = known.join(F.broadcast(sizes), "lang").where(share).select("lang", "text").distinct()
    grams = chosen.select("lang", F.explode(counted(F.col("text"))).alias("g"))
    totals = grams.groupBy("lang", F.col("g.gram").alias("gram")).agg(F.sum("g.n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < RANKS).toArrow()
    names, holders = np.unique(np.array(top["lang"].to_pylist(), object), return_inverse=True)
    codes = top["gram"].to_numpy().astype(np.uint64)
    order = np.lexsort((holders, codes))
    grams, starts = np.unique(codes[order], return_index=True)
    return Profiles(names.tolist(), grams, np.append(starts, len(codes)), holders[order], top["rank"].to_numpy()[order])


def predict_language(text: Column, profiles: Profiles) -> Column:
    """Struct of lang_pred and score (0 to 1, higher is closer to the profile).

    A null text, or one without a letter, is ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [profiles.predict(value) for value in texts_of(texts)]
        names, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)
