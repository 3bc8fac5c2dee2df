"""Near copies among embedding vectors, by a forest of random-projection trees.

Each tree cuts the vectors again and again at the median of a random direction; vectors close
to a cut go to both sides. Near copies land in a common leaf of one tree or another, so only
vectors of one leaf are compared, exactly and in double precision. A pair that meets in
several leaves counts in the first of them alone. Vectors that all lie about as close together
as a link allows can't be cut without tearing links apart: they stay together in one leaf.

The trees are fitted on a bounded sample, and every vector is then sent down all of them.
Equal vectors travel as one with a count. A leaf of more than ``BLOCK`` vectors is compared
block by block in separate tasks, so none of its pairs is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.columns import runs
from fraudscope.llm.components import components, stored
from fraudscope.llm.sampling import about

TREES = 8
LEAF = 128  # vectors aimed at in a leaf
BLOCK = 1024
LOOSE = 2.0  # vectors within so many times the distance of a link from their centre are not cut
SPILL = 0.12  # distance from a cut, in standard deviations, within which a vector goes both ways


class Forest:
    """Balanced trees as arrays: node k of a tree has children 2k + 1 and 2k + 2.

    ``near`` is the distance of a link; a node whose vectors lie no farther apart is a leaf.
    """

    def __init__(self, sample: np.ndarray, depth: int, near: float = 0.0, trees: int = TREES, seed: int = 7):
        random = np.random.default_rng(seed)
        self.depth, nodes = depth, 2**depth - 1
        self.directions = random.standard_normal((trees, nodes, sample.shape[1])).astype(np.float32)
        self.cuts = np.zeros((trees, nodes))
        self.margins = np.zeros((trees, nodes))
        self.whole = np.zeros((trees, 2 * nodes + 1), bool)
        for tree in range(trees):
            held = {0: sample}
            for node in range(nodes):
                points = held.pop(node, sample[:0])
                if len(points) and np.sqrt(points.var(axis=0).sum()) <= LOOSE * near:
                    self.whole[tree, node] = True
                    continue
                along = points @ self.directions[tree, node]
                if len(along):
                    self.cuts[tree, node] = np.median(along)
                    self.margins[tree, node] = SPILL * along.std()
                left = along < self.cuts[tree, node]
                held[2 * node + 1], held[2 * node + 2] = points[left], points[~left]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs; a leaf's number tells its tree too."""
        rows, leaves = [], []
        for tree, directions in enumerate(self.directions):
            row, node, done = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), []
            for _ in range(self.depth):
                whole = self.whole[tree, node]
                done.append((row[whole], node[whole]))
                row, node = row[~whole], node[~whole]
                along = np.einsum("ij,ij->i", vectors[row], directions[node]) - self.cuts[tree, node]
                left, right = along < self.margins[tree, node], along >= -self.margins[tree, node]
                row, node = np.append(row[left], row[right]), np.append(2 * node[left] + 1, 2 * node[right] + 2)
            for row, node in (*done, (row, node)):
                rows.append(row)
                leaves.append(node + tree * 2 ** (self.depth + 1))
        return np.concatenate(rows), np.concatenate(leaves)


def unit_rows(values: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in values.to_pylist()])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(dtype)


def link_similar_vectors(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least: float = 0.98,
    sample: int = 50_000,
) -> DataFrame:
    """Per vector: its key, n_links, component_id and kept (whether it stands for its component).

    Vectors are compared when their labels are equal and not null, and so are their lengths.
    Vectors that are null, empty, all zero, or hold null or non-finite components link with
    nothing. ``n_links`` counts the other vectors found with a cosine of ``least`` or more.
    """
    spark = rows.sparkSession
    values = F.col(vector).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col(label).isNotNull() & F.forall(values, finite) & F.exists(values, lambda x: x != 0)
    # adding zero makes a negative zero a plain one, so that equal vectors are equal keys
    named = rows.select(
        F.col(key).cast("long").alias("id"), F.when(usable, F.transform(values, lambda x: x + F.lit(0.0))).alias("vector"), F.col(label).alias("label")
    ).withColumn("kind", F.when(F.col("vector").isNotNull(), F.xxhash64("label", F.size("vector"), "vector")))
    equal = named.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("kind").alias("kind"))
    sets = stored(equal.withColumn("part", F.xxhash64("label", F.size("vector"))), "vectors")

    total = sets.count()
    widths = [row[0] for row in sets.groupBy(F.size("vector").alias("w")).count().orderBy(F.desc("count"), "w").limit(64).collect()]
    depth = max(0, int(min(total, sample) // LEAF).bit_length())
    near = float(np.sqrt(max(0.0, 2 - 2 * least)))
    forests = {}
    for width in widths:
        seen = about(sets.where(F.size("vector") == width).select("id", "vector"), "id", sample).select("vector").toArrow()["vector"]
        forests[width] = Forest(unit_rows(seen, np.float32), depth if width == widths[0] else min(depth, len(seen) // LEAF), near)
    shared = spark.sparkContext.broadcast(forests)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch["vector"]])
            for width in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == width)))
                if width in shared.value:
                    row, leaf = shared.value[width].leaves(unit_rows(part["vector"], np.float32))
                else:  # of a rare length: all in one leaf
                    row, leaf = np.arange(len(part)), np.zeros(len(part), np.int64)
                order = np.lexsort((leaf, row))
                leaf, ends = leaf[order], np.cumsum(np.bincount(row, minlength=len(part)))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(leaf))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("part", "id", "copies", "vector")), lists], ["part", "id", "copies", "vector", "leaves"])

    schema = "part bigint, id bigint, copies bigint, vector array<double>, leaves array<bigint>"
    placed = sets.select("part", "id", "copies", "vector").mapInArrow(place, schema)
    met = placed.select("*", F.explode("leaves").alias("leaf"))
    blocks = placed.select("part", F.explode("leaves").alias("leaf")).groupBy("part", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks")
    dealt = (
        met.join(blocks, ["part", "leaf"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("part", "leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "copies", "vector", "leaves")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, leaf, low, high), found in runs(batches, 4):
            ids, copies, own = (found[c].to_numpy() for c in ("id", "copies", "own"))
            units = unit_rows(found["vector"])
            near = np.triu(units @ units.T >= least, 1)
            if low != high:  # pairs inside a block meet where it stands alone
                near &= own[:, None] != own
            a, b = np.nonzero(near)
            if len(a):
                leaves = [set(row) for row in found["leaves"].to_pylist()]
                first = np.array([min(leaves[i] & leaves[j]) == leaf for i, j in zip(a, b)])
                a, b = a[first], b[first]
            if len(a):
                links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                root = np.arange(len(ids))
                while True:  # the smallest position reachable over the links
                    low_root = np.minimum(root[a], root[b])
                    before = root.copy()
                    np.minimum.at(root, a, low_root)
                    np.minimum.at(root, b, low_root)
                    root = root[root]
                    if (root == before).all():
                        break
                k = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[k]), pa.array(links[k].astype(np.int64)), pa.array(ids[root[k]])], ["id", "links", "to"])

    spread = dealt.repartition("part", "leaf", "low", "high").sortWithinPartitions("part", "leaf", "low", "high")
    links = stored(spread.mapInArrow(compare, "id bigint, links bigint, to bigint"), "vector-links")
    joined = components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    summary = (
        sets.select("kind", "id", "copies").join(counted, "id", "left").join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select("kind", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    out = named.select("id", "kind").join(summary, "kind", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
