"""Byte-pair encoding by forced boundaries, and decoding.

Two neighbouring bytes that never stand next to each other inside any vocabulary token can
never be merged into one token. Every such pair in a text is therefore a certain cut: the
fragments between the cuts are encoded independently of each other and their ids are
concatenated. Fragments are short and repeat, so each is merged once and then looked up.

The codec reads a ``tokenizers`` JSON file of the kind with lower-cased words and a mark at
each word's end, and gives the ids that library gives without adding special tokens.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.columns import Memo, lent, texts_of

WORD_END = "</w>"
LAST = "\n"  # after a fragment that ends its word; no symbol is a line break
SHORT = 64  # symbols; longer fragments are merged with a heap, in n log n steps


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {byte: chr(byte) for byte in shown}
    rest = (byte for byte in range(256) if byte not in symbols)
    symbols.update({byte: chr(0x100 + k) for k, byte in enumerate(rest)})
    return [symbols[byte] for byte in range(256)]


class SubwordCodec:
    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.space = regex.compile(r"[\s\x1c-\x1f]")
        self.odd_space = regex.compile(r"[\x1c-\x1f]")
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = byte_symbols()
        self.joined = set()
        for token in self.ids:
            inner = token.removesuffix(WORD_END)
            self.joined.update(zip(inner, inner[1:]))
        self.fragments = Memo(self._merge)
        self.pieces = Memo(self._encode_piece)
        size = max([*self.ids.values(), *self.special.values()]) + 1
        names = [""] * size
        for token, k in [*self.ids.items(), *self.special.items()]:
            names[k] = token
        self.names = pa.array(names)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if "<|" in text:
            parts = self.special_split.split(text)
            return b"".join(
                np.int32(self.special[part]).tobytes() if part in self.special else self._encode_plain(part)
                for part in parts
            )
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # str.split() also splits on four control characters that are not white space here
        pieces = regex.split(r"\s+", text) if self.odd_space.search(text) else text.split()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a run of characters without white space."""
        if piece.isascii():
            piece = piece.lower()
        else:  # each character is lowered by itself, so a sigma keeps its form at a word's end
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        out: list[bytes] = []
        for word in self.word.findall(piece):
            symbols = word if word.isascii() and word.isprintable() else "".join(map(self.symbols.__getitem__, word.encode()))
            start = 0
            for cut, pair in enumerate(zip(symbols, symbols[1:]), 1):
                if pair not in self.joined:
                    out.append(self.fragments[symbols[start:cut]])
                    start = cut
            out.append(self.fragments[symbols[start:] + LAST])
        return b"".join(out)

    def _merge(self, fragment: str) -> bytes:
        """Join the pair of the lowest rank, leftmost first, until none is left."""
        symbols = list(fragment)
        if symbols[-1] == LAST:
            symbols.pop()
            symbols[-1] += WORD_END
        if len(symbols) > SHORT:
            symbols = self._merge_long(symbols)
        rank_of, none = self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            k = ranks.index(best)
            symbols[k] += symbols.pop(k + 1)
            del ranks[k]
            if k:
                ranks[k - 1] = rank_of((symbols[k - 1], symbols[k]), none)
            if k < len(ranks):
                ranks[k] = rank_of((symbols[k], symbols[k + 1]), none)
        return array("i", [self.ids[s] for s in symbols if s in self.ids]).tobytes()

    def _merge_long(self, symbols: list[str | None]) -> list[str]:
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        heap = [(r, k, p) for k, p in enumerate(zip(symbols, symbols[1:])) if (r := self.ranks.get(p)) is not None]
        heapq.heapify(heap)
        while heap:
            _, k, pair = heapq.heappop(heap)
            n = after[k]
            if n < 0 or (symbols[k], symbols[n]) != pair:
                continue
            symbols[k], symbols[n] = pair[0] + pair[1], None
            after[k] = after[n]
            if after[n] >= 0:
                before[after[n]] = k
            for left, right in ((before[k], k), (k, after[k])):
                if left >= 0 and right >= 0 and (r := self.ranks.get((symbols[left], symbols[right]))) is not None:
                    heapq.heappush(heap, (r, left, (symbols[left], symbols[right])))
        return [s for s in symbols if s is not None]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of id lists: this vocabulary has no decoder, so tokens are joined by a space."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values))
        return pc.binary_join(tokens, " ")


def id_lists(encoded: list[bytes], dtype=np.int32) -> pa.ListArray:
    """Arrow lists of ids from one byte string of ids per row."""
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(x) // np.dtype(dtype).itemsize for x in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype)))


class Subwords:
    """Encoding and decoding as column functions.

    The tokenizer file (a few MB) is read once here and broadcast, so executors need not
    have it. A null text has no ids; no ids decode to an empty text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        with open(path, encoding="utf-8") as file:
            self.shared = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        shared = self.shared

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            with lent(shared, SubwordCodec) as codec:
                return id_lists([codec.encode(text) for text in texts_of(texts)])

        return encode(text)

    def decode(self, ids: Column) -> Column:
        shared = self.shared

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            with lent(shared, SubwordCodec) as codec:
                return codec.decode(ids)

        return decode(ids)
