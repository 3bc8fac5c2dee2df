"""Small helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts_of(values: pa.Array) -> list[str]:
    """The texts of an Arrow batch, null as empty."""
    return ["" if value is None else value for value in values.to_pylist()]


def hand_back() -> None:
    """Return free memory to the system; Python processes outlive their task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The batches in pieces, so that a worker holds what it makes of ``rows`` texts, not of a whole batch.

    At the end it hands back memory, as workers outlive their task.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    hand_back()


def fold_of(key: Column, folds: int) -> Column:
    """Remainder of the CRC-32 of a key's decimal text, a stable way to hold rows out."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
    """Groups of rows that agree in the first ``keys`` columns, which hold sorted integers.

    Holds one group at a time, also where it spans several batches.
    """
    held: list[pa.RecordBatch] = []
    now = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in range(keys)]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *changes], [*changes, batch.num_rows]):
            key = tuple(int(c[a]) for c in columns)
            if key != now and held:
                yield now, pa.Table.from_batches(held)
                held = []
            now = key
            held.append(batch.slice(a, b - a))
    if held:
        yield now, pa.Table.from_batches(held)
    del held
    hand_back()


_built: dict[str, object] = {}


def built_once(shared, build):
    """What ``build`` makes of a broadcast value, kept by the worker process for its next batches."""
    if _built.get("from") is not shared:
        _built.update({"from": shared, "value": build(shared.value)})
    return _built["value"]


def forget() -> None:
    """Drop what the worker remembers and hand the memory back to the system."""
    _built.clear()
    gc.collect()  # codecs and their memos refer to each other
    hand_back()


@contextmanager
def lent(shared, build, idle: float = 1.0):
    """As ``built_once``, but dropped ``idle`` seconds after the last batch.

    Worker processes outlive their stage; what they remember would take memory from the next one.
    """
    timer = _built.pop("timer", None)
    if timer:
        timer.cancel()
    try:
        yield built_once(shared, build)
    finally:
        timer = _built["timer"] = Timer(idle, forget)
        timer.daemon = True
        timer.start()


class Memo(dict):
    """Remembers what ``make`` returns for the keys seen last, ``limit`` to twice as many.

    Words repeat so often that most lookups hit, while rare words never fill the memory:
    a full memo becomes the old one, from which keys that are asked for again come back.
    """

    def __init__(self, make, limit: int = 250_000):
        super().__init__()
        self.make, self.limit, self.old = make, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value
