"""Quality rules, periodic runs and conversation repair on small made-up tables."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.llm import periodic_runs, quality_rules
from fraudscope.llm.turn_repair import conversation_reports, repair_conversations

PROSE = " ".join(f"word{k} and" for k in range(40))
PASSAGE = "one two three four five six seven eight"
TEXTS = [
    None,
    "",
    " \t\n",
    "Ünï \x1c 你好 $5 #tag\n\nline\nline\n line",
    PROSE,
    f"{PASSAGE} nine {PASSAGE} {PROSE}",
    f"{PASSAGE} {PASSAGE} {PASSAGE}",
    PROSE.replace(" ", "### "),
    PROSE.upper(),
    "\n".join([PROSE[:200]] * 5),
    PROSE + " x" * 60,
    "a" * 100_000 + " " + PROSE,
]


def counts(text):
    """The counts of a text, found window by window."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    repeated = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (len(words), sum(map(len, words)), symbols, sum(x in lines[:k] for k, x in enumerate(lines)), len(repeated))


def test_rules_count_and_reject(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    order = quality_rules.order_rules(docs)
    assert sorted(order) == sorted(quality_rules.RULES)
    rows = docs.select("doc_id", quality_rules.judge(F.col("text"), order).alias("v"), quality_rules.passes(F.col("text")).alias("passes"))
    for row in rows.orderBy("doc_id").collect():
        want = counts(TEXTS[row["doc_id"]])
        assert tuple(row["v"])[:5] == want
        assert row["v"]["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert row["v"]["kept"] == row["passes"] == (row["doc_id"] in (4, 5))


def test_rules_need_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert sorted(quality_rules.order_rules(docs)) == sorted(quality_rules.RULES)
    assert docs.select(quality_rules.judge(F.col("text"))).count() == 0


def plain_runs(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        for start in range(len(words) - p):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - start >= max(6, 4 * p) and (start == 0 or words[start - 1] != words[start - 1 + p]):
                found.setdefault((start, end + p - start), p)
    return sorted((start, p, length) for (start, length), p in found.items())


@pytest.mark.parametrize("grid", [16, 1 << 15])
def test_runs_equal_a_plain_search(monkeypatch, grid):
    """A small grid sends all but the shortest texts the way of very long ones."""
    monkeypatch.setattr(periodic_runs, "GRID", grid)
    periodic_runs.small_grid.cache_clear()
    random = np.random.default_rng(3)
    for size in range(0, 90, 2):
        for kinds in (1, 2, 4):
            words = random.integers(0, kinds, size)
            if size > 12:
                words[size // 3 :] = np.resize(words[size // 3 :][: size // 9 + 1], size - size // 3)
            assert periodic_runs.runs_of(words) == plain_runs(words.tolist())
    periodic_runs.small_grid.cache_clear()


def test_grammar_tells_how_far_places_agree():
    words = np.random.default_rng(5).integers(0, 2, 300)
    words[150:280] = words[20:150]
    grammar = periodic_runs.Grammar(words)
    for i in range(0, 150, 7):
        j = i + 130
        ahead = next((k for k in range(300 - j) if words[i + k] != words[j + k]), 300 - j)
        back = next((k for k in range(i) if words[i - 1 - k] != words[j - 1 - k]), i)
        assert (grammar.agree(i, j, 1), grammar.agree(i, j, -1)) == (ahead, back)


def test_collapsed_texts(spark):
    texts = [None, "", "so  it goes", "go " * 9 + "home", "a b a b a b a b a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = docs.select("doc_id", periodic_runs.find_runs(F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [row["f"]["collapsed"] for row in rows] == ["", "", "so it goes", "go home", "a b"]
    assert [tuple(r) for r in rows[4]["f"]["runs"]] == [(0, 9, 2)]


# chat turns made up for this test
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 3, "assistant", "Both."),
    (3, 0, "user", "Still there?"),
    (4, 0, "user", "Again?"), (4, 0, "user", "Again?"), (4, 1, "assistant", "Yes"), (4, 2, None, None),
    (5, None, "tool", "42."), (5, 1, "assistant", "It is 42."),
]


def test_conversations_get_the_cheapest_repair(spark):
    turns = spark.createDataFrame(CHATS, "conv_id int, turn int, role string, text string").withColumn("part", F.lit("x"))
    reports = {row["conv_id"]: row for row in conversation_reports(turns).collect()}
    edits = {key: (row["edits"], row["cost"]) for key, row in reports.items()}
    assert edits == {1: ("KKK", 0), 2: ("KIKK", 3), 3: ("KI", 3), 4: ("KDKD", 11), 5: ("RK", 3)}
    assert [reports[4][name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [0, 1, 1, 1, 2]
    assert reports[2]["gaps"] == 1
    repaired = {row["conv_id"]: [tuple(t) for t in row["turns"]] for row in repair_conversations(turns).collect()}
    assert repaired[2] == [("user", "One?"), ("assistant", ""), ("user", "Two?"), ("assistant", "Both.")]
    assert repaired[5] == [("user", "42."), ("assistant", "It is 42.")]


def test_no_conversations(spark):
    assert conversation_reports(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
