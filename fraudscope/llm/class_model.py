"""Class-based n-gram language model.

Words belong to classes. The model predicts a word's class from the class before it, and the
word from its class, so it needs far fewer counts than a model of word pairs. The classes of
the most frequent words are found by exchange clustering: a word moves to the class where
the class pairs of the corpus become most probable, again and again until few words move.
Every other training word then joins the class under which its neighbours in all training
texts are most probable. Only words never seen are left; they share one open class.

Counts cover every training text. The ``VOCABULARY`` most frequent words are broadcast (17
bytes each); the classes and counts of all others are joined to the places where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.columns import texts_of
from fraudscope.llm.components import stored
from fraudscope.llm.hashing import run_hashes

END = np.uint64(0)  # the token after each text's last word; no word's hash is taken to be 0
VOCABULARY = 1 << 17
CLUSTERED = 1000  # words whose classes are found by exchange; all others join these classes
CLASSES = 64
CHUNK = 1 << 21  # tokens counted at a time


def tokens(text: str) -> np.ndarray:
    return np.append(run_hashes(text, 1), END)


def counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.sort(hashes)
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return hashes[starts], np.diff(np.append(starts, len(hashes)))


def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Tokens of whole texts end to end, about ``CHUNK`` at a time."""
    held, size = [], 0
    for batch in batches:
        for text in texts_of(batch.column(0)):
            held.append(tokens(text))
            size += len(held[-1])
            if size >= CHUNK:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all tokens of the one text column, words as hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            words, counts = counted(chunk)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def place_of(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Position of each word in the sorted vocabulary, and its length for words not in it."""
    if not len(known):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, len(known))


def pair_counts(texts: DataFrame, known: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """How often one unit follows another; units are clustered words and fixed classes."""
    shared = texts.sparkSession.sparkContext.broadcast((known, unit))
    width = int(unit.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, unit = shared.value
        total = np.zeros(width * width, np.int64)
        for chunk in in_chunks(batches):
            units = unit[place_of(known, chunk)]
            total += np.bincount(np.append(unit[place_of(known, np.array([END]))], units[:-1]) * width + units, minlength=width * width)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    rows = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # width ** 2 at most
    out = np.zeros(width * width)
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(width, width)


def _xlogx(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def exchange(pairs: np.ndarray, movable: int, classes: int, sweeps: int = 8) -> np.ndarray:
    """Class of every unit: the first ``movable`` are clustered, each other one stays alone."""
    classes = min(classes, movable)
    own = np.append(np.arange(movable) % max(1, classes), classes + np.arange(len(pairs) - movable))
    member = np.zeros((len(pairs), classes + len(pairs) - movable))
    member[np.arange(len(pairs)), own] = 1
    table = member.T @ pairs @ member
    for _ in range(sweeps if classes > 1 else 0):
        moved = 0
        for word in range(movable):
            to, back, self = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]
            old = own[word]
            to[old] -= self
            back[old] -= self
            table[old] -= to
            table[:, old] -= back
            table[old, old] -= self
            k = np.arange(classes)
            gain = (_xlogx(table[:classes] + to) - _xlogx(table[:classes])).sum(axis=1)
            gain += (_xlogx(table[:, :classes] + back[:, None]) - _xlogx(table[:, :classes])).sum(axis=0)
            corner = table[k, k]
            gain += _xlogx(corner + to[k] + back[k] + self) + _xlogx(corner) - _xlogx(corner + to[k]) - _xlogx(corner + back[k])
            for sums, more in ((table.sum(axis=1)[:classes], to.sum() + self), (table.sum(axis=0)[:classes], back.sum() + self)):
                gain -= _xlogx(sums + more) - _xlogx(sums)
            new = int(gain.argmax())
            table[new] += to
            table[:, new] += back
            table[new, new] += self
            if new != old:
                member[word, old], member[word, new], own[word] = 0, 1, new
                moved += 1
        if moved <= movable // 100:
            break
    return own


def sorted_out(texts: DataFrame, known: np.ndarray, near: np.ndarray, pairs: np.ndarray, classes: int) -> DataFrame:
    """(word, n, class) of every training word that the exchange left out.

    ``near`` gives each known word's class for now and ``pairs`` counts those classes: first
    the ``classes`` found by exchange, then the end token's, then any others. A word goes to
    the class under which the classes before and after it are most probable.
    """
    width = len(pairs)
    table = pairs[:classes] + 1.0, pairs[:, :classes].T + 1.0
    after, before = (np.log(side / side.sum(axis=1, keepdims=True)).T for side in table)
    shared = texts.sparkSession.sparkContext.broadcast((known, near, np.concatenate([before, after])))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word of a chunk with the classes around it, two bytes for each place."""
        known, near, _ = shared.value
        start = near[place_of(known, np.array([END]))]
        for chunk in in_chunks(batches):
            units = near[place_of(known, chunk)]
            at = np.flatnonzero(units > classes)
            at = at[np.argsort(chunk[at])]
            words, counts = counted(chunk[at]) if len(at) else (np.empty(0, np.uint64), np.empty(0, np.int64))
            around = np.stack([np.append(start, units)[at], units[at + 1]], axis=1).astype(np.uint8)
            ends = np.append(0, 2 * np.cumsum(counts)).astype(np.int32)
            around = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(around.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), around], ["word", "around"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value[2]

        def settled(words: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
            n = seen[:, :width].sum(axis=1).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), pa.array((seen @ fit).argmax(axis=1).astype(np.int32))], ["word", "n", "class"])

        words, seen = np.empty(0, np.int64), np.empty((0, 2 * width))  # the last word, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            around = batch.column(1).to_pylist()
            rows = np.append(words, batch.column(0).to_numpy())
            row = np.cumsum(np.append(0, rows[1:] != rows[:-1]))
            codes = np.frombuffer(b"".join(around), np.uint8).reshape(-1, 2) + np.array([0, width])
            at = np.repeat(row[len(words) :], [len(a) // 2 for a in around])
            now = np.bincount((at[:, None] * 2 * width + codes).ravel(), minlength=(row[-1] + 1) * 2 * width).reshape(-1, 2 * width).astype(float)
            now[: len(seen)] += seen
            rows = rows[np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))]
            yield settled(rows[:-1], now[:-1])
            words, seen = rows[-1:], now[-1:]
        yield settled(words, seen)

    found = texts.mapInArrow(neighbours, "word bigint, around binary").repartition("word").sortWithinPartitions("word")
    return found.mapInArrow(choose, "word bigint, n bigint, class int")


PLACE = "word bigint, next bigint, left int, right int"


def places(words: np.ndarray, classes: np.ndarray, start: int, free: int) -> list[np.ndarray]:
    """Where words of the class ``free`` stand: the word, the next one, and the classes around it.

    The next word counts only where its class is ``free`` too; elsewhere the word itself fills its place.
    """
    at = np.flatnonzero(classes == free)
    right = classes[at + 1]
    following = np.where(right == free, words[at + 1], words[at])
    return [words[at].view(np.int64), following.view(np.int64), np.append(start, classes)[at].astype(np.int32), right.astype(np.int32)]


def with_classes(rows: DataFrame, rest: DataFrame, free: int) -> DataFrame:
    """Places with the word's count and class, and the next word's class as ``right``; never seen words stay ``free``."""
    second = rest.select(F.col("word").alias("next"), F.col("class").alias("next_class"))
    right = F.when(F.col("right") == free, F.coalesce("next_class", F.lit(free))).otherwise(F.col("right"))
    joined = rows.join(rest, "word", "left").join(second, "next", "left")
    return joined.withColumn("right", right).withColumn("class", F.coalesce("class", F.lit(free))).withColumn("n", F.coalesce("n", F.lit(0)))


def class_pairs(texts: DataFrame, known: np.ndarray, word_class: np.ndarray, rest: DataFrame) -> np.ndarray:
    """How often one class follows another in all texts."""
    shared = texts.sparkSession.sparkContext.broadcast((known, word_class))
    free = int(word_class[-1])
    width = free + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, word_class = shared.value
        start = word_class[place_of(known, np.array([END]))]
        total = np.zeros(width * width, np.int64)
        for chunk in in_chunks(batches):
            classes = word_class[place_of(known, chunk)]
            total += np.bincount(np.append(start, classes[:-1]) * width + classes, minlength=width * width)
            columns = places(chunk, classes, start, free)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(columns[0]), pa.int64())], ["word", "next", "left", "right", "times"])
        pairs = np.flatnonzero(total)
        left, right = (pa.array(side.astype(np.int32)) for side in np.divmod(pairs, width))
        yield pa.RecordBatch.from_arrays([pa.nulls(len(pairs), pa.int64())] * 2 + [left, right, pa.array(total[pairs])], ["word", "next", "left", "right", "times"])

    rows = stored(texts.mapInArrow(count, PLACE + ", times bigint"), "class-pairs")
    found = with_classes(rows.where("word is not null").drop("times"), rest, free)
    # a pair of two joined words is counted at the first of them
    both = F.array(F.struct(F.col("left").alias("a"), F.col("class").alias("b")), F.struct(F.col("class").alias("a"), F.col("right").alias("b")))
    found = found.select(F.explode(both).alias("pair")).select("pair.*", F.lit(1).cast("bigint").alias("times"))
    rows = rows.where("word is null").select(F.col("left").alias("a"), F.col("right").alias("b"), "times").union(found)
    rows = rows.where((F.col("a") != free) & (F.col("b") != free)).groupBy("a", "b").agg(F.sum("times").alias("n")).toArrow()  # width ** 2 at most
    out = np.zeros((width, width))
    out[rows["a"].to_numpy(), rows["b"].to_numpy()] = rows["n"].to_numpy()
    return out


@dataclass
class ClassModel:
    known: np.ndarray  # sorted hashes of the vocabulary; one more entry in the two arrays below is the open class
    counts: np.ndarray
    word_class: np.ndarray
    follow: np.ndarray  # log10 probability of a class after another
    mass: np.ndarray  # log10 of the number of training tokens in each class
    total: int
    distinct: int


def fit(texts: DataFrame, counts: DataFrame, vocabulary: int = VOCABULARY) -> tuple[ClassModel, DataFrame]:
    """Fit the model to a text column and its word counts.

    Also returns (word, n, class) of the words that the exchange left out, the only place
    that holds those outside the vocabulary.
    """
    size = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == 0, F.col("n")))).first()
    total, distinct, ends = size[0] or 0, size[1], size[2] or 0
    top = counts.where("word <> 0").orderBy(F.desc("n"), "word").limit(vocabulary).toArrow()
    words, n = np.append(top["word"].to_numpy().view(np.uint64), END), np.append(top["n"].to_numpy(), ends)
    rank = np.arange(len(words))
    clustered = min(len(words) - 1, CLUSTERED)
    # after the clustered words come the end token, classes by frequency for now, and one for all other words
    tier = 1 + np.log2(np.maximum(n, 1)).astype(np.int64)
    unit = np.where(rank < clustered, rank, clustered + tier)
    unit[words == END] = clustered
    order = np.argsort(words)
    known, n, unit = words[order], n[order], np.append(unit[order], clustered + 65)
    used, unit = np.unique(np.append(np.arange(clustered + 1), unit), return_inverse=True)
    unit = unit[clustered + 1 :]
    pairs = pair_counts(texts, known, unit)
    own = exchange(pairs, clustered, CLASSES)
    classes = min(CLASSES, clustered)
    member = np.zeros((len(pairs), own.max() + 1))
    member[np.arange(len(pairs)), own] = 1
    near = own[unit]
    rest = stored(sorted_out(texts, known, near, member.T @ pairs @ member, classes), "word-classes")
    more = rest.orderBy(F.desc("n"), "word").limit(vocabulary).toArrow()  # holds all of the vocabulary that the exchange left out
    word_class = np.minimum(near, classes + 1)
    at = place_of(known, more["word"].to_numpy().view(np.uint64))
    word_class[at[at < len(known)]] = more["class"].to_numpy()[at < len(known)]
    table = class_pairs(texts, known, word_class, rest)
    mass = np.log10(np.maximum(table.sum(axis=0), 1))
    table[-1] = table.sum(axis=0)  # after a word never seen, classes are as frequent as anywhere
    table += 1
    return ClassModel(known, np.append(n, 0), word_class, np.log10(table / table.sum(axis=1, keepdims=True)), mass, total, distinct), rest


def score_texts(docs: DataFrame, train: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: int = VOCABULARY) -> DataFrame:
    """Per text of ``docs``: n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the model's log10 probability of the whole text, its end included;
    ``base_score`` is that of single words with one added to each count. Both take all words
    never seen for one word. A null or blank text is the end token alone. The model learns
    from the texts of ``train``.
    """
    counts = stored(word_counts(train.select(text)), "word-counts")
    model, rest = fit(train.select(text), counts, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    whole = np.log10(model.total + model.distinct + 1)
    follow, mass, free = model.follow, model.mass, len(model.mass) - 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        start = m.word_class[place_of(m.known, np.array([END]))]
        plain = np.log10(m.counts + 1.0)
        emit = np.log10(np.maximum(m.counts, 1)) - m.mass[m.word_class]
        emit[-1] = 0  # added, like the class pairs of other words, once their classes are joined
        follow = m.follow.copy()
        follow[free] = follow[:, free] = 0
        for batch in batches:
            rows, others = [], []
            for value in texts_of(batch.column(1)):
                words = tokens(value)
                at = place_of(m.known, words)
                classes = m.word_class[at]
                fits = follow[np.append(start, classes[:-1]), classes].sum() + emit[at].sum()
                rows.append((len(words), int((m.counts[at] > 0).sum()), plain[at].sum() - len(words) * whole, fits))
                others.append(places(words, classes, start, free))
            sizes, known, base, fits = zip(*rows) if rows else ((),) * 4
            offsets = np.append(0, np.cumsum([len(o[0]) for o in others])).astype(np.int32)
            fields = [np.concatenate(side) for side in zip(*others)] if others else [np.empty(0, t) for t in (np.int64, np.int64, np.int32, np.int32)]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([*map(pa.array, fields)], ["word", "next", "left", "right"]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(fits, pa.float64()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_tokens", "known", "base", "fits", "others"])

    @F.arrow_udf("double")
    def fit_of(left: pa.Array, own: pa.Array, right: pa.Array, n: pa.Array, first: pa.Array) -> pa.Array:
        left, own, right, n = (side.to_numpy() for side in (left, own, right, n))
        word = np.where(own == free, 0.0, np.log10(np.maximum(n, 1)) - mass[own])
        return pa.array(word + follow[own, right] + np.where(first.to_numpy(zero_copy_only=False), follow[left, own], 0.0))

    place = PLACE.replace(" ", ":").replace(",:", ", ")
    schema = f"doc bigint, n_tokens bigint, known bigint, base double, fits double, others array<struct<{place}>>"
    scored = stored(docs.select(F.col(key).cast("long"), text).mapInArrow(score, schema), "text-scores")
    found = with_classes(scored.select("doc", F.explode("others").alias("o")).select("doc", "o.*"), rest, free)
    found = found.select("doc", "n", fit_of("left", "class", "right", "n", F.col("left") != free).alias("fit"))
    more = found.groupBy("doc").agg(F.count_if(F.col("n") > 0).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"), F.sum("fit").alias("fit"))
    return scored.drop("others").join(more, "doc", "left").select(
        F.col("doc").alias(key),
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        (F.col("fits") + F.coalesce("fit", F.lit(0.0))).alias("score"),
    )
