"""Exact similarity join of texts on word n-grams, by a token-group matrix.

Two texts are linked when the Jaccard similarity of their sets of word n-grams (shingles)
reaches a threshold. The steps:

1. Texts with equal sets are one set from here on, whatever their number.
2. Shingles are put in one order, rare before frequent ones. Two similar sets share one of
   their first few shingles, so only those few are compared; most sets share none.
3. Similar sets are put into groups of bounded size. The matrix of shingles and groups tells
   which groups can hold partners of each other.
4. For such pairs of groups, a set's overlap with the union of the other group's shingles
   bounds its overlap with each of its members; only sets that can still reach the
   threshold are compared with the members one by one.
5. Links are joined to components. Of the links that a pair of groups holds, only as many are
   returned as connect the same sets, so no group of copies is expanded into all its pairs.

Every step gives whole results: the order, groups and bounds only save work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.columns import runs, slices, texts_of
from fraudscope.llm.components import components, stored
from fraudscope.llm.hashing import BASE, mixed, shingles

GROUP = 256  # sets
CHUNK = 1 << 21  # shingles counted at a time
OFTEN = 8  # occurrences in a chunk that make a shingle frequent
FREQUENT = 1 << 17  # frequent shingles kept at most; they are broadcast with 16 bytes each
MARKS = 1 << 26  # bits that tell the sets to open, 8 MB; more sets than bits only cost time
MOST_MARKS = 1 << 29  # bits that tell the shared shingles, 64 MB at most; fewer than 16 a shingle only cost time
COMMON = 8  # sets that share a shingle before it names a group
SIZES = 64  # steps of size, on a logarithmic scale: the sets of a group differ in size by 1.6% at most


def frequent_shingles(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """Hashes of frequent shingles, the rarest first. They only set the order of comparison."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def often() -> pa.RecordBatch:
            grams = np.sort(np.concatenate(held))
            starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            counts = np.diff(np.append(starts, len(grams)))
            many = counts >= OFTEN
            return pa.RecordBatch.from_arrays([pa.array(grams[starts[many]].view(np.int64)), pa.array(counts[many])], ["shingle", "n"])

        for batch in slices(batches):
            for value in texts_of(batch.column(0)):
                held.append(shingles(value, width))
                size += len(held[-1])
                if size >= CHUNK:
                    yield often()
                    held, size = [], 0
        if size:
            yield often()

    counted = docs.select(text).mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    return np.ascontiguousarray(top["shingle"].to_numpy()[::-1]).view(np.uint64)


def bitmap(grams: np.ndarray) -> np.ndarray:
    """One bit for each value of the shingles' low bits, two to four times as many as shingles."""
    bits = np.zeros(max(64, 2 << len(grams).bit_length()), bool) if len(grams) else np.zeros(64, bool)
    bits[grams & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little")


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The same bitmap for fewer low bits."""
    while len(bits) > size:
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


def open_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows (one, other, group, set) of the sets that may have partners across a pair of groups.

    A set's shingles whose bit is missing in the union of the other group's bitmaps are in
    none of its members, which bounds the overlap with all of them at once. Where that leaves
    both groups open, the bitmaps of the members bound each overlap in the same way.
    """
    for (one, other), rows in runs(batches, 2):
        groups, sizes = rows["group"].to_numpy(), rows["n"].to_numpy()
        maps = [np.frombuffer(b, np.uint8) for b in rows["bits"].to_pylist()]
        width = min(map(len, maps))
        maps = np.array([folded(b, width) for b in maps])
        sides = np.flatnonzero(groups == one), np.flatnonzero(groups == other)
        if one != other:
            closed = []
            for k in (0, 1):
                union = np.bitwise_or.reduce(maps[sides[1 - k]], axis=0)
                lost = np.bitwise_count(maps[sides[k]] & ~union).sum(axis=1, dtype=np.int64)
                closed.append(100 * (sizes[sides[k]] - lost) < percent * sizes[sides[k]])
            sides = sides[0][~closed[0]], sides[1][~closed[1]]
        keep = np.zeros(len(groups), bool)
        for k in sides[0]:
            lost = np.bitwise_count(maps[k] & ~maps[sides[1]]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * (sizes[k] - lost) >= percent * (sizes[k] + sizes[sides[1]])
            near &= sides[1] != k
            keep[k] |= near.any()
            keep[sides[1][near]] = True
        if keep.any():
            yield from rows.select(["one", "other", "group", "set"]).filter(pa.array(keep)).combine_chunks().to_batches()


def marked(places: DataFrame, bits: int = MARKS) -> bytes:
    """A bitmap of ``bits`` bits in which the places, numbers below ``bits``, are set."""
    place = places[0] + 1  # these functions count from one
    rows = places.select(place.alias("place")).groupBy(F.expr("bitmap_bucket_number(place)").alias("bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits"))
    held = bytearray(bits // 8 + 8192)
    for row in rows.collect():  # bits / 32768 rows of 4 KB
        held[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = row["bits"]
    return bytes(held)


def shared_shingles(sets: DataFrame) -> DataFrame:
    """(set, n, token, sets): the first shingles that several sets have, with the number of these sets.

    Most first shingles occur in one set only. A bitmap of the others drops nearly all of them
    where they are, before sets and shingles are shuffled to meet.
    """
    shared = sets.select(F.explode("first").alias("token")).groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = stored(shared, "shingle-counts")
    bits = min(max(1 << 20, 1 << (16 * shared.count()).bit_length()), MOST_MARKS)
    marks = sets.sparkSession.sparkContext.broadcast(marked(shared.select(F.pmod("token", F.lit(bits)).alias("place")), bits))

    @F.arrow_udf("array<bigint>")
    def several(first: pa.Array) -> pa.Array:
        held = np.frombuffer(marks.value, np.uint8)
        tokens, ends = first.flatten().to_numpy(), np.cumsum(first.value_lengths().to_numpy(zero_copy_only=False))
        place = tokens & (bits - 1)
        keep = held[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
        offsets = np.append(0, np.append(0, np.cumsum(keep))[ends.astype(np.int64)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[keep]))

    return sets.select("set", "n", F.explode(several("first")).alias("token")).join(shared, "token")


def sketches(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Per text: number of shingles, a 128-bit digest and a bitmap of their set, and its first shingles in order."""
    frequent = frequent_shingles(docs, text, width)
    by_hash = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[by_hash], by_hash))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = shared.value
        for batch in slices(batches):
            sizes, left, right, first, bits = [], [], [], [], []
            for value in texts_of(batch.column(1)):
                grams = shingles(value, width)
                n = len(grams)
                sizes.append(n)
                left.append(int(grams.sum(dtype=np.uint64).view(np.int64)))
                right.append(int(mixed(grams ^ BASE).sum(dtype=np.uint64).view(np.int64)))
                bits.append(bitmap(grams).tobytes())
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    often = known[at] == grams
                    some = at[often]
                    grams = np.concatenate((grams[~often], known[some[np.argsort(place[some])]]))
                first.append(grams[: n - (percent * n + 99) // 100 + 1].view(np.int64) if n else grams.view(np.int64))
            offsets = np.append(0, np.cumsum([len(x) for x in first])).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(first) if first else np.empty(0, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(left, pa.int64()), pa.array(right, pa.int64()), lists, pa.array(bits, pa.binary())],
                ["doc", "n", "left", "right", "first", "bits"],
            )

    schema = "doc bigint, n bigint, left bigint, right bigint, first array<bigint>, bits binary"
    return docs.select(F.col(key).cast("long"), text).mapInArrow(sketch, schema)


def candidate_groups(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Groups of the sets that share a first shingle, and the pairs of groups to open.

    Returns (set, group) and (one, other). The sets of a group are of similar size. Two sets
    of a and b shingles must have percent / (100 + percent) * (a + b) in common to be
    linked. What they can have in common is bounded by the first shingles that both groups
    hold, and what follows the first shingles in the larger set. Were the sizes of a group
    further apart, this bound would leave groups open that share one shingle by chance, and
    their number grows with the square of the number of texts.
    """
    cells = stored(shared_shingles(sets), "shared-shingles")
    named = cells.groupBy("set", "n").agg(F.min(F.struct((F.col("sets") < COMMON).alias("rare"), "token")).alias("k"))
    named = named.select("set", "n", F.xxhash64("k.token", F.floor(F.log("n") * SIZES)).alias("name"))
    sizes = named.groupBy("name").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    groups = stored(named.join(sizes, "name").select("set", "n", F.xxhash64("name", F.pmod(F.xxhash64("set"), "parts")).alias("group")), "text-groups")

    ranges = groups.groupBy("group").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.count("*").alias("members"))
    matrix = stored(cells.select("set", "token").join(groups, "set").select("token", "group").distinct().join(ranges, "group"), "shingle-groups")
    one, other = (matrix.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("group", "low", "high", "members"))) for side in "ab")
    met = one.join(other, "token").where(
        f"(group_a < group_b or group_a = group_b and members_a > 1) and 100 * high_a >= {percent} * low_b and 100 * high_b >= {percent} * low_a"
    )
    pairs = met.groupBy(F.col("group_a").alias("one"), F.col("group_b").alias("other")).agg(
        F.count("*").alias("common"), F.first(F.col("low_a") + F.col("low_b")).alias("low"), F.first(F.greatest("high_a", "high_b")).alias("high")
    )
    most = f"common + ceil({percent} * high / 100) - 1"
    return groups, stored(pairs.where(f"{100 + percent} * ({most}) >= {percent} * low").select("one", "other"), "group-pairs")


def local_links(one: list[np.ndarray], other: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between two groups of sets (or inside one), as few as connect the same sets.

    Positions count through the first group and on through the second.
    """
    sets = one + other
    sizes = np.array([len(s) for s in sets])
    grams, where = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    open_sets = np.ones(len(sets), bool)
    if other:  # the overlap with the other group's union bounds that with its members
        split = len(one)
        held = np.zeros((2, len(grams)), bool)
        held[(rows >= split).astype(int), where] = True
        bound = np.bincount(rows, held[(rows < split).astype(int), where], len(sets))
        open_sets = 100 * bound >= percent * sizes
        if not open_sets[:split].any() or not open_sets[split:].any():
            return []
    keep = open_sets[rows]
    rows, where = rows[keep], where[keep]
    columns = np.cumsum(np.bincount(where, minlength=len(grams)) > 1) - 1
    keep = np.bincount(where, minlength=len(grams))[where] > 1
    rows, where = rows[keep], columns[where[keep]]
    order = np.argsort(where, kind="stable")
    rows, where = rows[order], where[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(where[-1]) + 1 if len(where) else 0, 4096):
        a, b = np.searchsorted(where, (start, start + 4096))
        slab = np.zeros((len(sets), 4096), np.float32)
        slab[rows[a:b], where[a:b] - start] = 1
        overlap += slab @ slab.T
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    if other:
        linked[:split, :split] = linked[split:, split:] = False
    links, seen = [], np.zeros(len(sets), bool)
    for root in np.flatnonzero(linked.any(axis=1)):
        ring = np.zeros(len(sets), bool)
        ring[root] = not seen[root]
        while ring.any():
            seen |= ring
            ring = linked[ring].any(axis=0) & ~seen
            links += [(int(root), int(k)) for k in np.flatnonzero(ring)]
    return links


def link_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """Per text: its key, n_shingles, and component_id, the smallest key reachable over links.

    ``percent`` is the least Jaccard similarity of a link in whole percent. Words are runs of
    characters other than ASCII white space, with A-Z lowered. A null or blank text has no
    shingles and links with nothing. Keys are distinct integers.
    """
    found = stored(sketches(docs, key, text, width, percent), "text-sketches")
    equal = found.where("n > 0").groupBy("left", "right").agg(F.min("doc").alias("set"))
    sets = found.join(equal.select(F.col("set").alias("doc")), "doc", "left_semi").select(F.col("doc").alias("set"), "n", "first")
    groups, pairs = candidate_groups(sets, percent)
    sides = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("group"))
    maps = groups.join(found.select(F.col("doc").alias("set"), "bits"), "set")
    met = sides.join(maps, "group").select("one", "other", "group", "set", "n", "bits").repartition("one", "other").sortWithinPartitions("one", "other")
    opened = stored(met.mapInArrow(lambda rows: open_groups(rows, percent), "one bigint, other bigint, group bigint, set bigint"), "open-groups")

    marks = docs.sparkSession.sparkContext.broadcast(marked(opened.select(F.pmod(F.xxhash64("set"), F.lit(MARKS)))))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(marks.value, np.uint8)
        for batch in slices(batches):
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array(bits[place // 8] >> (place % 8).astype(np.uint8) & 1 == 1))
            grams = [shingles(value, width).tobytes() for value in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], ["set", "grams"])

    texts = docs.select(F.col(key).cast("long").alias("set"), F.col(text).alias("text")).where("set is not null")
    whole = texts.select("set", "text", F.pmod(F.xxhash64("set"), F.lit(MARKS))).mapInArrow(tokens, "set bigint, grams binary")
    dealt = opened.join(whole, "set").select("one", "other", "group", "set", "grams")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (one, other), rows in runs(batches, 2):
            names, groups = rows["set"].to_numpy(), rows["group"].to_numpy()
            grams = [np.frombuffer(value, np.uint64) for value in rows["grams"].to_pylist()]
            first, second = np.flatnonzero(groups == one), np.flatnonzero(groups == other)
            if len(first) and len(second):
                second = second if one != other else second[:0]
                names = names[np.append(first, second)]
                found = local_links([grams[k] for k in first], [grams[k] for k in second], percent)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(names[list(side)]) for side in zip(*found)], ["a", "b"])

    links = dealt.repartition("one", "other").sortWithinPartitions("one", "other").mapInArrow(compare, "a bigint, b bigint")
    joined = components(links).select(F.col("node").alias("set"), "component")
    named = equal.join(joined, "set", "left").select("left", "right", F.coalesce("component", "set").alias("component"))
    members = found.select("doc", "n", F.when(F.col("n") > 0, F.col("left")).alias("left"), "right")
    return members.join(named, ["left", "right"], "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )
