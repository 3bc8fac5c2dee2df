"""Token-id files: all documents' ids end to end, with compact document boundaries.

A file holds, for documents in ascending order of id: eight bytes ``TOKENID1``, the bytes of
one id (2 or 4), the documents' ids and the ends of their token runs, both in Elias-Fano
code, and then the token ids themselves. A boundary costs a few bits instead of a 64-bit
table entry, and the run of any document is found without reading the others.

Files are cut at a fixed number of tokens, so writing and reading take bounded memory. Each
gets a name of its own, and only those named in the manifest count: what a lost or repeated
task leaves behind is never read.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudscope.llm import elias_fano
from fraudscope.llm.columns import Memo, texts_of
from fraudscope.llm.subwords import byte_symbols
from fraudscope.session import work_dir

MAGIC = b"TOKENID1"
# how byte-level models of this kind part a text into words before they merge bytes
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LOST_SPACE = re.compile(r"\s (?!\S)")


class PieceEncoder:
    """A ``tokenizers`` byte-level model that encodes each distinct word once.

    Such a model joins one space to the word after it and never merges across words, so a
    text can be cut before every single space. Texts with runs of white space around a
    space, or with special tokens, are encoded whole.
    """

    def __init__(self, definition: str, end_id: int):
        self.model = Tokenizer.from_str(definition)
        self.model.no_truncation()
        self.model.no_padding()
        self.dtype = np.dtype("<u2" if max(self.model.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.special = [token.content for token in self.model.get_added_tokens_decoder().values()]
        self.merges, self.symbols = self.model.model, byte_symbols()
        self.pieces = Memo(lambda piece: b"".join([self.words[word] for word in WORDS.findall(piece)]), 400_000)
        self.words = Memo(self._word, 600_000)
        self.end = np.array([end_id], self.dtype).tobytes()

    def _ids(self, text: str) -> bytes:
        return np.array(self.model.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _word(self, word: str) -> bytes:
        symbols = "".join([self.symbols[byte] for byte in word.encode()])
        return np.array([token.id for token in self.merges.tokenize(symbols)], self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if LOST_SPACE.search(text) or any(token in text for token in self.special):
            return self._ids(text) + self.end
        first, *rest = text.split(" ")
        return b"".join([self.pieces[first], *map(self.pieces.__getitem__, [" " + piece for piece in rest]), self.end])


def pack(keys: list[int], runs: list[bytes], width: int) -> bytes:
    ends = np.cumsum([len(run) // width for run in runs])
    return b"".join([MAGIC, bytes([width]), elias_fano.write(np.array(keys)), elias_fano.write(ends), *runs])


class TokenFile:
    """Reads a file's bytes: document ids, boundaries, and the ids of any document."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token-id file")
        view = memoryview(data)
        self.keys = elias_fano.Reader(view[9:])
        self.ends = elias_fano.Reader(view[9 + self.keys.end :])
        self.ids = np.frombuffer(data, f"<u{data[8]}", offset=9 + self.keys.end + self.ends.end)

    def tokens(self, k: int) -> np.ndarray:
        """Token ids of the k-th document."""
        return self.ids[self.ends.select(k - 1) if k else 0 : self.ends.select(k)]


def store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = 2,
    most: int = 1 << 23,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the files into a new folder and return the manifest: part, number, name, docs, tokens.

    Documents are dealt by ranges of their id. A null text is written as the end id alone.
    A file is closed when it holds ``most`` tokens or more.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = PieceEncoder(shared.value, end_id), TaskContext.get().partitionId()
        width = encoder.dtype.itemsize
        files, root = store(folder)
        keys, runs, size, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(pack(keys, runs, width))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "name": name, "docs": len(keys), "tokens": size // width}]
            )

        files.create_dir(root, recursive=True)
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                run = encoder.encode(value)
                keys.append(doc)
                runs.append(run)
                size += len(run)
                if size >= most * width:
                    yield close()
                    keys, runs, size, number = [], [], 0, number + 1
        if keys:
            yield close()

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    manifest = ordered.mapInArrow(write, "part bigint, number bigint, name string, docs bigint, tokens bigint")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document, read from the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the tokens of all documents before it; the checksum is that of the
    ids as little-endian 32-bit integers.
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    places = manifest.select("name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{root}/{row['name']}") as file:
                    held = TokenFile(file.read())
                ends = held.ends.all()
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(held.ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held.keys.all()), pa.array(starts + row["base"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return places.repartition("name").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_folder(spark: SparkSession) -> str:
    return work_dir(spark, "token-files", fresh=True)
