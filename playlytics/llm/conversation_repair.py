"""Repair of damaged conversations at least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Each turn is kept (K), given another role (R) or
deleted (D), and empty turns are inserted (I).  Of the cheapest ways, the one
whose letters come first in ASCII order is taken.

The search is Viterbi's over the role that stands last.  The survivors of all
roles form a tree of back pointers in which every node counts its references.
Once all survivors share an ancestor, its edits are final: they are emitted
and forgotten.  So memory holds only the part of a conversation that is still open,
while ties are settled by comparing all of that part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of giving another role, deleting, inserting, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What may follow each last role; an empty conversation has none.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Last roles with which a conversation may end.
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: A survivor that is dearer than the cheapest one by more than this can't win: the cheapest
#: could go on as it does after one insertion (2) and a deletion in place of a system turn (3), or two insertions.
SLACK = INSERT + DELETE

FAULTS = ("blank", "duplicate", "truncated")


@dataclass(frozen=True)
class Move:
    """From one last role to another by some edits; ``roles`` are the roles of the turns that they leave."""

    source: str
    target: str
    cost: int
    edits: str
    roles: str


@cache
def moves(initial: str, fault: str | None) -> list[Move]:
    """What can be done with a turn whose role begins with ``initial``.

    Insertions come right before a turn that stays; before a deleted one they
    could as well come after it, which sorts first.  Of moves between the same
    two roles only the cheapest counts."""
    out = [Move(x, x, DELETE, "D", "") for x in NEXT]
    if fault in ("blank", "duplicate"):
        return out
    extra = TRUNCATED if fault == "truncated" else 0
    for source in NEXT:
        last, edits, roles = source, "", ""
        for _ in range(3):
            role = NEXT[last][-1]
            if initial and initial in NEXT[last]:
                out.append(Move(source, initial, extra + INSERT * len(edits), edits + "K", roles + initial))
            out.append(Move(source, role, extra + INSERT * len(edits) + REROLE, edits + "R", roles + role))
            last, edits, roles = role, edits + "I", roles + role
    # The last one of each pair stays, which is the cheapest, or first in order.
    return list({(m.source, m.target): m for m in sorted(out, key=lambda m: (m.cost, m.edits), reverse=True)}.values())


@cache
def endings() -> list[Move]:
    """Insertions after the last turn that make a sound end."""
    whole = [Move(x, x, 0, "", "") for x in ENDS]
    return [*whole, Move("u", "a", INSERT, "I", "a"), Move("s", "a", 2 * INSERT, "II", "ua")]


class Node:
    """One move of a survivor, with the turn it dealt with, and the nodes that go on from it."""

    __slots__ = ("parent", "depth", "move", "turn", "references", "next")

    def __init__(self, parent: Node | None, move: Move | None, turn: object):
        self.parent, self.move, self.turn = parent, move, turn
        self.depth = parent.depth + 1 if parent else 0
        self.references, self.next = 0, set()


def _open_edits(node: Node, other: Node) -> tuple[str, str]:
    """The edits of two nodes of the same depth since their last common ancestor."""
    a, b = [], []
    while node is not other:
        a.append(node.move.edits)
        b.append(other.move.edits)
        node, other = node.parent, other.parent
    return "".join(reversed(a)), "".join(reversed(b))


def _before(node: Node, edits: str, other: Node, others: str) -> bool:
    """Whether the edits that lead to ``node`` and then ``edits`` sort before the other's."""
    a, b = _open_edits(node, other)
    return a + edits < b + others


class Repair:
    """The search over one conversation.  :meth:`add` and :meth:`finish` give the moves that have become final, with their turns."""

    def __init__(self) -> None:
        self.root = Node(None, None, None)
        self.root.references = 1
        self.alive: dict[str, tuple[int, Node]] = {"": (0, self.root)}
        self.cost = 0

    def _step(self, options: list[Move], turn: object) -> None:
        best: dict[str, tuple[int, Node, Move]] = {}
        for move in options:
            if move.source in self.alive:
                cost, node = self.alive[move.source]
                cost += move.cost
                known = best.get(move.target)
                if known is None or cost < known[0] or cost == known[0] and _before(node, move.edits, known[1], known[2].edits):
                    best[move.target] = (cost, node, move)
        least = min(cost for cost, _, _ in best.values())
        old, self.alive = self.alive, {}
        for target, (cost, node, move) in best.items():
            if cost <= least + SLACK:
                new = Node(node, move, turn)
                new.references = 1
                node.next.add(new)
                node.references += 1
                self.alive[target] = (cost, new)
        for _, node in old.values():
            self._release(node)

    def _release(self, node: Node) -> None:
        node.references -= 1
        while not node.references and node.parent:
            node.parent.next.discard(node)
            node.parent.references -= 1
            node = node.parent

    def _final(self) -> Iterator[tuple[Move, object]]:
        while self.root.references == 1 and self.root.next:
            (self.root,) = self.root.next
            self.root.parent = None
            yield self.root.move, self.root.turn
            self.root.turn = None

    def add(self, initial: str, fault: str | None, turn: object) -> Iterator[tuple[Move, object]]:
        self._step(moves(initial, fault), turn)
        return self._final()

    def finish(self) -> Iterator[tuple[Move, object]]:
        self._step(endings(), None)
        ends = [self.alive[x] for x in ENDS if x in self.alive]
        best = ends[0]
        for cost, node in ends[1:]:
            if cost < best[0] or cost == best[0] and _before(node, "", best[1], ""):
                best = (cost, node)
        self.cost = best[0]
        for _, node in self.alive.values():
            if node is not best[1]:
                self._release(node)
        return self._final()


# Spark --------------------------------------------------------------------------


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with ``fault``: blank (nothing but white space), duplicate (the
    conversation had that role and text before), truncated (doesn't end with
    ``.``, ``!`` or ``?``) or null, whichever comes first."""
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(seen, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return turns.withColumn("fault", fault)


_EDITS = "conv_id long, turn long, edit string, role string, text string, fault string, was string, cost long"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), in order.

    One row per edit: conv_id, turn, edit (K, R, D or I), role and text after it
    (null when deleted), fault, ``was`` (the role before; null when inserted),
    and in a last row of each conversation, without an edit, its cost.
    All rows of a conversation follow each other in one partition.

    Turns are taken by ``turn``, nulls first, and equal ones by role and text.  A null
    role or text counts as empty; a turn without a role can't be kept as it is.
    Turns without a conv_id belong to no conversation and are left out.
    A conversation is read as a stream: however long, it is never held as a whole.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = with_faults(turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repaired, _EDITS)


_ARROW = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64())] + [(c, pa.string()) for c in ("edit", "role", "text", "fault", "was")] + [("cost", pa.int64())])


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    repair, current = None, None

    def emit(final: Iterable[tuple[Move, tuple | None]]) -> None:
        for move, turn in final:
            for i, edit in enumerate(move.edits):
                role = ROLES.get(move.roles[i : i + 1])
                if edit == "I":
                    rows.append((current, None, "I", role, "", None, None, None))
                else:
                    number, was, text, fault = turn
                    rows.append((current, number, edit, None if edit == "D" else was if edit == "K" else role, None if edit == "D" else text, fault, was, None))

    def flushed() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, schema=_ARROW)

    def end() -> None:
        emit(repair.finish())
        rows.append((current, *[None] * 6, repair.cost))

    for batch in batches:
        for conv_id, number, role, text, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if repair is None or conv_id != current:
                if repair:
                    end()
                repair, current = Repair(), conv_id
            emit(repair.add(role[:1], fault, (number, role, text, fault)))
        if rows:
            yield flushed()
    if repair:
        end()
        yield flushed()


_REPORT = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from the rows of :func:`repair_conversations`:
    conv_id, gaps (turn numbers missing between the first and the last), turns by fault, illegal
    (neighbouring roles that may not follow each other), cost, audit (the
    letters of all edits) and repaired_sha256 (of the repaired turns as ``role:text`` lines)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new = lambda: ({f: 0 for f in FAULTS} | {"illegal": 0, "numbers": 0, "first": None, "last": None, "was": None, "lines": 0}, [], hashlib.sha256())
        seen, audit, digest = new()
        for batch in batches:
            out = []
            for conv_id, number, edit, role, text, fault, was, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if edit is None:
                    gaps = seen["last"] - seen["first"] + 1 - seen["numbers"] if seen["numbers"] else 0
                    out.append((conv_id, gaps, *(seen[f] for f in FAULTS), seen["illegal"], cost, "".join(audit), digest.hexdigest()))
                    seen, audit, digest = new()
                    continue
                audit.append(edit)
                if was is not None:
                    seen["illegal"] += seen["was"] is not None and seen["was"] + was[:1] not in ("su", "ua", "au")
                    seen["was"] = was[:1]
                    if fault:
                        seen[fault] += 1
                    if number is not None and number != seen["last"]:
                        seen["first"] = number if seen["first"] is None else seen["first"]
                        seen["last"], seen["numbers"] = number, seen["numbers"] + 1
                if role is not None:
                    digest.update(("\n" if seen["lines"] else "").encode() + f"{role}:{text}".encode())
                    seen["lines"] += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _REPORT)], schema=_REPORT)

    kinds = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _REPORT)
    return edits.mapInArrow(run, kinds)
