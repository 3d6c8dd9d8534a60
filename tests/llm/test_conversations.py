"""Conversation repair and the prefix tree against brute force.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from playlytics.llm.conversation_repair import Repair, repair_conversations, repair_report
from playlytics.llm.prefix_trie import DoubleArray, dense_ids, prefix_tree

KIND = "conv_id long, turn long, role string, text string, fault string, t string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best of all repairs, found by trying each."""
    best = (10**9, "")

    def go(i: int, last: str, cost: int, letters: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and last in ("", "a"):
            best = min(best, (cost, letters))
        if inserted < 3:
            for role in "ua":
                if role in FOLLOWS[last]:
                    go(i, role, cost + 2, letters + "I", inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, last, cost + 3, letters + "D", 0)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if initial and initial in FOLLOWS[last]:
                    go(i + 1, initial, cost + more, letters + "K", 0)
                for role in "ua":
                    if role in FOLLOWS[last]:
                        go(i + 1, role, cost + 2 + more, letters + "R", 0)

    go(0, "", 0, "", 0)
    return best


def test_repair_equals_trying_everything():
    rng = random.Random(3)
    for _ in range(600):
        turns = [(rng.choice(["s", "u", "u", "a", "a", "x", ""]), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 7))]
        repair = Repair()
        letters = [m.edits for initial, fault in turns for m, _ in repair.add(initial, fault, None)]
        letters += [m.edits for m, _ in repair.finish()]
        assert (repair.cost, "".join(letters)) == cheapest(turns), turns


def test_repair_forgets_what_is_final():
    rng, repair, open_turns, most = random.Random(4), Repair(), 0, 0
    for _ in range(20_000):
        fault = rng.choice([None, None, "blank", "truncated"])
        open_turns += 1 - sum(1 for _ in repair.add(rng.choice("sua"), fault, None))
        most = max(most, open_turns)
    assert most < 200


def report(spark, rows):
    found = repair_report(repair_conversations(spark.createDataFrame(rows, KIND)))
    return {r["conv_id"]: r for r in found.collect()}


def test_repair_report(spark):
    own = ("f", "t")
    rows = [
        (1, 0, "user", "Hi.", *own), (1, 1, "assistant", "Hello!", *own),
        (2, None, "user", "Hi.", *own), (2, 3, "user", "Hi.", *own), (2, 5, "assistant", " \t", *own), (2, 6, "assistant", "so", *own),
        (3, 1, None, None, *own),
        (4, 1, "system", "Be kind.", *own), (4, 2, "assistant", "x " * 100_000 + "Fine?  ", *own),
        (None, 1, "user", "Lost.", *own),
    ]
    found = report(spark, rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    assert set(found) == {1, 2, 3, 4}
    assert [found[1][f] for f in fields] == [0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hello!")]
    # Neighbours: user-user and assistant-assistant.
    assert [found[2][f] for f in fields] == [1, 1, 1, 1, 2, 7, "KDDK", sha("user:Hi.\nassistant:so")]
    assert [found[3][f] for f in fields] == [0, 1, 0, 0, 0, 3, "D", sha("")]
    assert [found[4][f] for f in fields] == [0, 0, 0, 0, 1, 2, "KIK", sha("system:Be kind.\nuser:\nassistant:" + "x " * 100_000 + "Fine?  ")]
    assert report(spark, []) == {}


def tree(lists: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The nodes by going through every opening of every conversation."""
    members = defaultdict(list)
    for c, turns in lists.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        inner = [below(p) for p in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return sum(x[0] for x in inner) or 1, saved + sum(x[1] for x in inner)

    out = set()
    for path, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(lists[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out.add((min(ids), len(path), parent, len(ids), len(children[path]), *below(path), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_prefix_tree_equals_brute_force(spark, partitions):
    rng = random.Random(partitions)
    lists = {}
    for c in range(300):
        start = lists[rng.randrange(c)][: rng.randint(0, 6)] if c and rng.random() < 0.8 else []
        lists[c * 3] = lists[c] = start + [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bb", "é🙂"])) for _ in range(rng.randint(0, 3))]
    lists |= {1000 + i: [("user", "same")] * 4 for i in range(100)}
    lists[5000] = [("user", str(i)) for i in range(700)]
    rows = [(c, i, role or None, text or None, "x", "y") for c, turns in lists.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        everyone = spark.createDataFrame([(c,) for c in lists], "conv_id long")
        found = prefix_tree(spark.createDataFrame([*rows, (None, 1, "user", "x", "", "")], KIND), everyone)
        columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
        assert found.columns == columns
        got = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(set(got))
    assert set(got) == tree(lists)


def test_prefix_tree_of_nothing(spark):
    assert prefix_tree(spark.createDataFrame([], KIND)).collect() == []


def test_double_array_finds_its_paths_only():
    rng = np.random.default_rng(5)
    lists = sorted({tuple(rng.integers(0, 40, rng.integers(1, 6)).tolist()) for _ in range(3000)})
    offsets = np.cumsum([0, *map(len, lists)])
    turns = np.concatenate([np.array(x) for x in lists])
    array = DoubleArray.packed(turns, offsets)
    slots = array.walk(turns, offsets)
    paths = {x[: i + 1] for x in lists for i in range(len(x))}
    assert (slots > 0).all() and len(np.unique(slots)) == len(paths)
    others = [tuple(rng.integers(0, 45, 4).tolist()) for _ in range(2000)]
    found = array.walk(np.array(others).reshape(-1), np.arange(0, 8001, 4)).reshape(-1, 4)
    assert all((found[i, d] > 0) == (x[: d + 1] in paths) for i, x in enumerate(others) for d in range(4))


def test_dense_ids_number_turns_by_level():
    keys = np.array([[5, 1], [9, 1], [5, 1], [7, 1], [8, 1]])
    assert dense_ids(keys, np.array([0, 2, 5])).tolist() == [0, 1, 0, 2, 3]
