"""Secrets in texts: fixed patterns, and random strings told apart by character models.

Two character-pair models, one of random strings and one of ordinary words and
identifiers, score every long token; a token whose log-likelihood ratio outweighs the rarity
of secrets is reported as kind ``random``. The models are trained from the corpus itself:
what the fixed patterns find is labelled random, every other word ordinary. Both models see a
token as the parts between its separators, or between small letters and capitals, so
a path or a compound name is as ordinary as its words.
"""

from __future__ import annotations

import math
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from fraudscope.llm.columns import texts_of
from fraudscope.llm.sampling import about

RARITY = 1e-8  # share of long tokens taken to be secrets beforehand
MARK = "[secret]"
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ALPHABET = string.ascii_letters + string.digits
WIDTH = len(ALPHABET) + 1  # 0 stands for the start of a part and for the separators between parts
CODES = np.zeros(256, np.int64)
CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(1, WIDTH)

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of what the fixed patterns find."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]


def pairs(token: str) -> np.ndarray:
    """Codes of the neighbouring characters in the parts of a token or text, the start of each part included."""
    codes = CODES[np.frombuffer(token.encode("latin-1", "replace"), np.uint8)]
    before = np.concatenate(([0], codes[:-1]))
    before[(before <= 26) & (codes > 26) & (codes <= 52)] = 0  # a capital after a small letter starts a part
    return (before * WIDTH + codes)[codes > 0]


@F.arrow_udf(ArrayType(StructType().add("random", BooleanType()).add("pair", IntegerType()).add("n", IntegerType())))
def labelled_pairs(texts: pa.Array) -> pa.Array:
    """How often each pair occurs in the secrets of a text, and in the words around them."""
    rows = []
    for text in texts_of(texts):
        secrets, others, at = [], [], 0
        for start, _, end, value in sorted(pattern_spans(text)):
            secrets.append(text[value:end])
            others.append(text[at:start])
            at = max(at, end)
        others.append(text[at:])
        row = []
        for random, parts in ((True, secrets), (False, others)):
            kinds, counts = np.unique(pairs(" ".join(parts)), return_counts=True)
            row += [{"random": random, "pair": int(p), "n": int(n)} for p, n in zip(kinds, counts)]
        rows.append(row)
    return pa.array(rows, pa.list_(pa.struct([("random", pa.bool_()), ("pair", pa.int32()), ("n", pa.int32())])))


def fit_ratios(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 5_000) -> np.ndarray:
    """Log-likelihood ratio, random over ordinary, of each character after another.

    Trained from about ``sample`` documents; a corpus without labelled secrets leaves the
    random model at its even prior.
    """
    seen = about(docs.select(key, text), key, sample).select(F.explode(labelled_pairs(F.col(text))).alias("p"))
    counts = np.ones((2, WIDTH * WIDTH))
    for row in seen.groupBy("p.random", "p.pair").agg(F.sum("p.n").alias("n")).collect():  # 2 * 63 * 63 rows at most
        counts[int(row["random"]), row["pair"]] += row["n"]
    counts = counts.reshape(2, WIDTH, WIDTH)
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def secret_spans(text: str, ratios: np.ndarray, rarity: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets of a text, in order."""
    least, found, more = -math.log(rarity), pattern_spans(text), []
    for m in TOKEN.finditer(text):
        if ratios[pairs(m[0])].sum() >= least and not any(s < m.end() and m.start() < e for s, _, e, _ in found):
            more.append((m.start(), 3, m.end(), m.start()))
    return [span[:3] for span in sorted(found + more)]


def without(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """The text with its spans (start, end), given by their start, replaced by a mark."""
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_secrets(text: Column, ratios: np.ndarray, rarity: float = RARITY) -> Column:
    """Spans (kind, start, end) in code points, end exclusive, by start and then kind.

    ``rarity`` is the share of long tokens taken to be secrets beforehand: a token must be
    more probable as a random string by that factor. Null and empty texts have no spans.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = (secret_spans(text, ratios, rarity) for text in texts_of(texts))
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in row] for row in rows], SPANS)

    return spans(text)


def redact(text: Column, spans: Column, mark: str = MARK) -> Column:
    """The text with every span replaced by a mark; overlapping spans become one."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([without(t, [(s["start"], s["end"]) for s in found], mark) if t and found else t for t, found in rows], pa.string())

    return cut(text, spans)


def redact_secrets(text: Column, ratios: np.ndarray, rarity: float = RARITY, mark: str = MARK) -> Column:
    """As ``redact`` of what ``find_secrets`` finds, in one step.

    Two steps in a row, one taking what the other returns beside the text, keep two Python
    processes for every task, and each holds memory until long after the task.
    """

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        return pa.array([without(t, [(s, e) for s, _, e in secret_spans(t, ratios, rarity)], mark) if t else t for t in rows], pa.string())

    return clean(text)


def named(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
