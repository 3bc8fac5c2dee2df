"""Repair of conversations by the cheapest edits that give a valid order of turns.

A valid conversation is empty, or holds pairs of a user's and an assistant's turn, after one
system turn or none. A turn may be kept, given to the user or the assistant, or deleted, and
empty turns may be inserted. The search has few states (what the last turn was), so the
costs of all states from some turn on, less their minimum, take few different forms. The
steps:

1. Tables tell for each form and each block of ``BLOCK`` turns what form holds before the
   block. A conversation is passed from its end to its start by such lookups.
2. On the way back each block is expanded: the forms inside it are found from its end, then
   edits are chosen from its start, the alphabetically first of those that cost least.
3. Conversations are sorted across all partitions and cut into parts of bounded size. Of a
   part that may belong to a longer conversation, its effect on every form and state is
   noted first; these small notes are chained, so parts are repaired independently.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructType

from fraudscope.llm.components import stored

WHITE = " \t\n\x0b\f\r"
BLOCK = 4  # turns
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3  # costs; the last is that of leaving a truncated turn
START, SYSTEM, USER, ASSISTANT = range(4)  # states: the last turn
NEXT = (USER, USER, ASSISTANT, USER)  # state after a turn that is inserted or given to another role
KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})  # by initial: s, u, a, other
ROLE = {USER: "user", ASSISTANT: "assistant"}
LEGAL = ("su", "ua", "au")
SYMBOLS = 9  # 0: must be deleted; else 1 + 2 * initial + truncated
NEVER = 1 << 20

PARTS = """part bigint, edge boolean, low bigint, high bigint, distinct_turns bigint, first string, last string, blank bigint,
duplicate bigint, truncated bigint, illegal bigint, symbols binary, roles array<string>, texts array<string>, moves binary"""
REPORT = """gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, edits string, digest string"""


def inserted(costs: list[int]) -> list[int]:
    """Costs of the states when turns may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[q]]) for q, c in enumerate(costs)]
    return costs


def before(costs: tuple[int, ...], symbol: int) -> list[int]:
    """Costs of the states before a turn, given those after it."""
    best = [DELETE + c for c in costs]
    if symbol:
        initial, extra = (symbol - 1) // 2, CUT_OFF * ((symbol - 1) % 2)
        for q in range(4):
            best[q] = min(best[q], extra + REROLE + costs[NEXT[q]])
            if q in KEPT[initial]:
                best[q] = min(best[q], extra + costs[KEPT[initial][q]])
    return inserted(best)


class Tables:
    """Forms of the cost vector, and what each symbol and each block of symbols makes of them."""

    def __init__(self):
        self.forms = [tuple(inserted([0, NEVER, NEVER, 0]))]  # form 0: the end of a conversation
        known, rows = {self.forms[0]: 0}, []
        for form in self.forms:  # grows until no new form is found
            row = []
            for symbol in range(SYMBOLS):
                costs = before(form, symbol)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in known:
                    known[costs] = len(self.forms)
                    self.forms.append(costs)
                row.append((known[costs], least))
            rows.append(row)
        self.step, self.base = np.array(rows).transpose(2, 0, 1)
        self.block_step = np.arange(len(self.forms))[:, None]
        for _ in range(BLOCK):
            self.block_step = self.step[self.block_step].transpose(0, 2, 1).reshape(len(self.forms), -1)
        self.expand = lru_cache(1 << 17)(self.expand)

    def expand(self, form: int, symbols: bytes) -> list[tuple[str, int, int]]:
        """From each state before some turns: the edits, their cost and the state after them."""
        path = [form]
        for symbol in reversed(symbols):
            path.append(int(self.step[path[-1], symbol]))
        path.reverse()
        found = []
        for start in range(4):
            q, edits, spent = start, [], 0
            for k, symbol in enumerate(symbols):
                here, after = self.forms[path[k]], self.forms[path[k + 1]]
                base = int(self.base[path[k + 1], symbol])
                initial, extra = (symbol - 1) // 2, CUT_OFF * ((symbol - 1) % 2)
                while True:  # letters in alphabetical order; the first that keeps to the least cost
                    left = base + here[q]
                    if DELETE + after[q] == left:
                        letter, cost, to = "D", DELETE, q
                    elif INSERT + here[NEXT[q]] == here[q]:
                        letter, cost, to = "I", INSERT, NEXT[q]
                    elif q in KEPT[initial] and extra + after[KEPT[initial][q]] == left:
                        letter, cost, to = "K", extra, KEPT[initial][q]
                    else:
                        letter, cost, to = "R", extra + REROLE, NEXT[q]
                    edits.append(letter)
                    q, spent = to, spent + cost
                    if letter != "I":
                        break
            found.append(("".join(edits), spent, q))
        return found

    def passed(self, symbols: bytes, form: int) -> tuple[list[tuple[int, bytes]], int]:
        """Blocks of the symbols with the form after each, and the form before them all."""
        head = len(symbols) % BLOCK
        blocks = np.frombuffer(symbols, np.uint8)[head:].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
        found = []
        for k in range(len(blocks) - 1, -1, -1):
            at = head + k * BLOCK
            found.append((form, symbols[at : at + BLOCK]))
            form = int(self.block_step[form, blocks[k]])
        if head:
            found.append((form, symbols[:head]))
            for symbol in reversed(symbols[:head]):
                form = int(self.step[form, symbol])
        return found[::-1], form

    def edits(self, symbols: bytes, form: int, state: int) -> tuple[str, int, int]:
        """The cheapest edits of some turns, their cost and the state after them."""
        texts, spent = [], 0
        for after, block in self.passed(symbols, form)[0]:
            text, cost, state = self.expand(after, block)[state]
            texts.append(text)
            spent += cost
        return "".join(texts), spent, state

    def moves(self, symbols: bytes) -> bytes:
        """For every form after the turns: the form before them, and the state to which each state leads."""
        rows = [[self.passed(symbols, v)[1], *(self.edits(symbols, v, q)[2] for q in range(4))] for v in range(len(self.forms))]
        return np.array(rows, np.uint8).tobytes()


@lru_cache(1)
def tables() -> Tables:
    return Tables()


def judged(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Distinct turns with their number of copies, first fault and symbol."""
    names = {key: "conv", turn: "turn", role: "role", text: "text"}
    rows = turns.select(*(F.col(a).alias(b) for a, b in names.items())).fillna("", ["role", "text"])
    rows = rows.groupBy(*names.values()).agg(F.count("*").alias("copies"))
    content = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    rows = rows.withColumns({"content": content, "at": F.coalesce("turn", F.lit(-(1 << 63)))})
    seen = rows.groupBy(F.col("conv").alias("c"), F.col("content").alias("d")).agg(F.min("at").alias("earliest"), F.count("*").alias("n"))
    rows = rows.join(seen.where("n > 1"), F.col("conv").eqNullSafe(F.col("c")) & (F.col("content") == F.col("d")), "left")
    end = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(end == "", 1).when(F.col("at") > F.col("earliest"), 2).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    )
    initial = F.left("role", F.lit(1))
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = rows.withColumn("fault", fault)
    symbol = F.when(F.col("fault").isin(1, 2), 0).otherwise(1 + 2 * place + (F.col("fault") == 3).cast("int"))
    return rows.select("conv", "turn", "role", "text", "copies", "fault", symbol.alias("symbol"))


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the sorted conversations, one or more for each; ``edge`` if it may not be whole."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        rows = [column.to_pylist() for column in batch.columns]
        convs = rows[0]
        edges = [k for k in range(len(convs)) if not k or convs[k] != convs[k - 1]] + [len(convs)]
        parts = []
        for a, b in zip(edges, edges[1:]):
            turns, roles, texts, copies, faults, symbols = (column[a:b] for column in rows[1:])
            initials = [role[:1] for role in roles]
            known = [turn for turn in turns if turn is not None]
            counts = Counter(faults)
            blank = sum(n for n, fault in zip(copies, faults) if fault == 1)
            again = sum(n - 1 for n, fault in zip(copies, faults) if fault != 1)
            code = b"".join(bytes([s]) + bytes(n - 1) for s, n in zip(symbols, copies))
            edge = a == 0 or b == len(convs)
            parts.append(
                {
                    "conv": convs[a],
                    "part": number,
                    "edge": edge,
                    "low": min(known, default=None),
                    "high": max(known, default=None),
                    "distinct_turns": len(set(known)),
                    "first": initials[0],
                    "last": initials[-1],
                    "blank": blank,
                    "duplicate": counts[2] + again,
                    "truncated": counts[3],
                    "illegal": sum(copies) - (b - a) + sum(x + y not in LEGAL for x, y in zip(initials, initials[1:])),
                    "symbols": code,
                    "roles": [role for role, s in zip(roles, symbols) if s],
                    "texts": [text for text, s in zip(texts, symbols) if s],
                    "moves": tables().moves(code) if edge else None,
                }
            )
            number += 1
        yield pa.RecordBatch.from_pylist(parts, schema(batch.schema.field(0).type))


def schema(key: pa.DataType) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    return pa.schema([("conv", key), *((name, kinds[kind]) for name, kind in (field.split() for field in PARTS.split(",")))])


@F.arrow_udf(ArrayType(StructType().add("part", LongType()).add("form", IntegerType()).add("state", IntegerType()).add("final", BooleanType())))
def chained(chains: pa.Array) -> pa.Array:
    """For the parts of a conversation in order: the form after each, the state before it, and whether it is the last."""
    found = []
    for parts in chains.to_pylist():
        moves = [np.frombuffer(part["moves"], np.uint8).reshape(-1, 5) for part in parts]
        forms = [0]
        for move in reversed(moves[1:]):
            forms.append(int(move[forms[-1], 0]))
        forms.reverse()
        row, state = [], START
        for k, (part, move) in enumerate(zip(parts, moves)):
            row.append({"part": part["part"], "form": forms[k], "state": state, "final": k == len(parts) - 1})
            state = int(move[forms[k], 1 + state])
        found.append(row)
    kind = pa.struct([("part", pa.int64()), ("form", pa.int32()), ("state", pa.int32()), ("final", pa.bool_())])
    return pa.array(found, pa.list_(kind))


@F.arrow_udf(StructType().add("cost", LongType()).add("edits", StringType()).add("turns", ArrayType(StructType().add("role", StringType()).add("text", StringType()))))
def mended(symbols: pa.Array, roles: pa.Array, texts: pa.Array, forms: pa.Array, states: pa.Array, finals: pa.Array) -> pa.Array:
    """Cost, edits and repaired turns of each part."""
    found = []
    for code, names, values, form, state, final in zip(*(column.to_pylist() for column in (symbols, roles, texts, forms, states, finals))):
        edits, cost, end = tables().edits(code, form, state)
        while final and end not in (START, ASSISTANT):
            edits, cost, end = edits + "I", cost + INSERT, NEXT[end]
        turns, place, rest = [], 0, iter(zip(names, values))
        for letter in edits:
            if letter == "I":
                state = NEXT[state]
                turns.append({"role": ROLE[state], "text": ""})
                continue
            symbol, place = code[place], place + 1
            if not symbol:
                continue
            role, text = next(rest)
            if letter == "K":
                state = KEPT[(symbol - 1) // 2][state]
                turns.append({"role": role, "text": text})
            elif letter == "R":
                state = NEXT[state]
                turns.append({"role": ROLE[state], "text": text})
        found.append({"cost": cost, "edits": edits, "turns": turns})
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array(found, pa.struct([("cost", pa.int64()), ("edits", pa.string()), ("turns", pa.list_(turn))]))


def repaired_parts(turns: DataFrame, key: str, turn: str, role: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Repaired parts: those that are a whole conversation, and those that may be one of several."""
    order = ("conv", "turn", "role", "text")
    rows = judged(turns, key, turn, role, text).repartitionByRange(*order).sortWithinPartitions(*order)
    parts = stored(rows.mapInArrow(cut, f"conv {turns.schema[key].dataType.simpleString()}, {PARTS}"), "conversation-parts")
    chains = parts.where("edge").groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "moves"))).alias("parts"))
    places = chains.select(F.inline(chained("parts")))
    whole = parts.where("not edge").withColumns({"form": F.lit(0), "state": F.lit(START), "final": F.lit(True)})
    fix = mended("symbols", "roles", "texts", "form", "state", "final")
    drop = ("edge", "symbols", "roles", "texts", "moves", "form", "state", "final", "fix")
    return tuple(rows.withColumn("fix", fix).select("*", "fix.*").drop(*drop) for rows in (whole, parts.where("edge").join(places, "part")))


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repaired turns of every conversation: key, part, edits, cost and turns (role, text).

    Turns are taken by their number, null first, then by role and text; a null role or text
    counts as empty. A long conversation comes in several parts, to be read by ``part``. Blank
    turns and repeats of an earlier role and text are always deleted. ``edits`` holds one letter
    an edit: Keep, Rerole, Delete or Insert.
    """
    whole, split = repaired_parts(turns, key, turn, role, text)
    return whole.unionByName(split).select(F.col("conv").alias(key), "part", "edits", "cost", "turns")


def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a conversation from its parts, which follow each other in order."""
    held, digest, kind = None, None, None

    def closed() -> dict:
        gaps = held["high"] - held["low"] + 1 - held["distinct_turns"] if held["low"] is not None else 0
        return {**held, "gaps": gaps, "edits": "".join(held["edits"]), "digest": digest.hexdigest()}

    for batch in batches:
        kind = pa.schema([batch.schema.field("conv"), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("edits", pa.string()), ("digest", pa.string())])
        done = []
        for part in batch.to_pylist():
            if held is None or held["conv"] != part["conv"]:
                if held is not None:
                    done.append(closed())
                held, digest, first = {**part, "edits": []}, hashlib.sha256(), True
            else:
                held["illegal"] += part["illegal"] + (held["last"] + part["first"] not in LEGAL)
                held["last"] = part["last"]
                for name in ("blank", "duplicate", "truncated", "cost"):
                    held[name] += part[name]
                if part["low"] is not None:
                    held["distinct_turns"] += part["distinct_turns"] - (held["high"] == part["low"])
                    held["high"] = part["high"]
                    held["low"] = part["low"] if held["low"] is None else held["low"]
            held["edits"].append(part["edits"])
            for turn in part["turns"]:
                digest.update(f"{'' if first else chr(10)}{turn['role']}:{turn['text']}".encode())
                first = False
        if done:
            yield pa.RecordBatch.from_pylist(done, kind)
    if held is not None:
        yield pa.RecordBatch.from_pylist([closed()], kind)


def conversation_reports(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation.

    Columns: key; gaps (missing turn numbers between the first and the last); blank, duplicate
    and truncated (turns by their first fault); illegal (neighbours whose roles can't follow
    each other); cost and edits as in ``repair_conversations``; digest (SHA-256 of the repaired
    ``role:text`` lines). An empty table has no rows.
    """
    whole, split = repaired_parts(turns, key, turn, role, text)
    kind = f"conv {turns.schema[key].dataType.simpleString()}, {REPORT}"
    split = split.repartition("conv").sortWithinPartitions("conv", "part")
    rows = whole.mapInArrow(reported, kind).unionByName(split.mapInArrow(reported, kind))
    return rows.withColumnRenamed("conv", key)
