"""The prefix tree of conversations: how many share each opening, and what sharing saves.

1. Each conversation becomes a list of turn ids.  Equal ones are counted and
   enter the tree once.
2. The lists are dealt in lexicographic order, so each shard holds those with
   neighbouring openings.  A shard numbers its turns densely and packs its part of
   the tree into a double array: the child of node ``s`` by turn ``t`` is slot
   ``base[s] + t``, and ``check`` of that slot is ``s``.
3. Walking the arrays gives the nodes.  Only nodes on the way to a shard's first or
   last list can lie in other shards too.  All others are complete.  The parts of the
   shared ones, few for each shard, are merged for the whole table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm.tables import join_group_summary, written

#: Turns per shard, in tables with more than enough of them for all tasks.
SHARD_TURNS = 1_000_000

NO_CONVERSATION = hashlib.sha256(b"").hexdigest()


def levels(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place in the lists: which lists are that long, and where their turn is."""
    active, sizes, depth = np.arange(len(offsets) - 1), np.diff(offsets), 0
    while len(active := active[sizes[active] > depth]):
        yield active, offsets[active] + depth
        depth += 1


class DoubleArray:
    """``base`` and ``check`` of a tree of dense turn ids; slot 0 is the root and a free slot's check is -1."""

    #: Free slots that are tried for a node with several children before it goes to the end.
    TRIES = 32

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.top, self.gaps = 1, np.empty(0, np.int64)

    @classmethod
    def packed(cls, turns: np.ndarray, offsets: np.ndarray) -> DoubleArray:
        """The tree of lists in lexicographic order; list ``i`` has the turns from ``offsets[i]`` to ``offsets[i + 1]``."""
        out, state = cls(), np.zeros(len(offsets) - 1, np.int64)
        for active, at in levels(offsets):
            parent, turn = state[active], turns[at]
            first = np.concatenate([[True], (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])])
            slots = out._place(parent[first], turn[first])
            state[active] = slots[np.cumsum(first) - 1]
        return out

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Slots for all children of one level; children of one parent are neighbours."""
        slots = np.empty(len(parents), np.int64)
        begin = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(np.append(begin, len(parents)))
        for i, size in zip(begin[sizes > 1], sizes[sizes > 1]):
            slots[i : i + size] = self._fit(turns[i : i + size])
        single = begin[sizes == 1]
        self.gaps = self.gaps[self.check[self.gaps] < 0]
        reused, self.gaps = self.gaps[: len(single)], self.gaps[len(single) :]
        rest = len(single) - len(reused)
        slots[single] = np.concatenate([reused, np.arange(self.top, self.top + rest)])
        self._grow(self.top + rest)
        self.base[parents] = slots - turns
        self.check[slots] = parents
        return slots

    def _fit(self, turns: np.ndarray) -> np.ndarray:
        """Free slots at the distances that ``turns`` have from each other."""
        steps = turns - turns.min()
        for gap in self.gaps[: self.TRIES]:
            slots = gap + steps
            if slots.max() < self.top and (self.check[slots] < 0).all():
                break
        else:
            slots, old = self.top + steps, self.top
            self._grow(int(slots.max()) + 1)
            free = np.ones(self.top - old, bool)
            free[steps] = False
            self.gaps = np.concatenate([self.gaps, old + np.flatnonzero(free)])
        self.check[slots] = 0  # taken; the parent is noted with the rest of the level
        return slots

    def _grow(self, top: int) -> None:
        self.top = top
        if top > len(self.check):
            more = max(top, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def walk(self, turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The slot that each turn of each list leads to; -1 from where the tree has no such path."""
        slots, state = np.full(len(turns), -1, np.int64), np.zeros(len(offsets) - 1, np.int64)
        for active, at in levels(offsets):
            known = state[active] >= 0
            slot = np.where(known, self.base[state[active]] + turns[at], -1)
            known &= (slot > 0) & (slot < self.top)
            known &= self.check[np.where(known, slot, 0)] == state[active]
            state[active] = slots[at] = np.where(known, slot, -1)
        return slots


def dense_ids(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the distinct rows of ``keys``, in the order in which the
    levels of the tree meet them, so that a node's children mostly have consecutive ones."""
    halves = [np.unique(k, return_inverse=True)[1].astype(np.int64) for k in keys.T]
    _, ids = np.unique(halves[0] * (halves[1].max(initial=0) + 1) + halves[1], return_inverse=True)
    order = np.concatenate([at for _, at in levels(offsets)] or [np.empty(0, np.int64)])
    _, first = np.unique(ids[order], return_index=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    return rank[ids] if len(ids) else ids


_LONGS = ("depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "size", "along")
_NODE = pa.schema(
    [("conv_id", pa.int64())] + [(c, pa.int64()) for c in _LONGS] + [("ends", pa.string()), ("path", pa.binary()), ("parent_path", pa.binary())]
)
_NODE_KIND = "conv_id long, " + ", ".join(f"{c} long" for c in _LONGS) + ", ends string, path binary, parent_path binary"


def shard_nodes(conv: np.ndarray, copies: np.ndarray, ends: list[str], offsets: np.ndarray, keys: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """The nodes of one shard's lists.

    Those on the way to the first and to the last list have a ``path``, a digest that
    names the node in every shard, and one row for each of the two (``along``);
    their sums leave out other such nodes.  A node below one of them has its ``parent_path``."""
    turns, lengths = dense_ids(keys, offsets), np.diff(offsets)
    tree = DoubleArray.packed(turns, offsets)
    slots = tree.walk(turns, offsets)
    count = tree.top
    members, smallest = np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    np.add.at(members, slots, np.repeat(copies, lengths))
    np.minimum.at(smallest, slots, np.repeat(conv, lengths))
    members[0], smallest[0] = copies.sum(), conv.min()
    depth, tokens, ending = np.zeros(count, np.int64), np.zeros(count, np.int64), np.full(count, -1)
    depth[slots] = np.arange(len(slots)) - np.repeat(offsets[:-1], lengths) + 1
    tokens[slots] = size
    ending[np.where(lengths > 0, slots[np.maximum(offsets[1:] - 1, 0)] if len(slots) else 0, 0)] = np.arange(len(conv))
    parent = tree.check[:count]

    ways = [np.concatenate([[0], slots[offsets[i] : offsets[i + 1]]]) for i in dict.fromkeys((0, len(conv) - 1))]
    shared = np.zeros(count, bool)
    for way in ways:
        shared[way] = True
    nodes = np.flatnonzero((members > 0) & ~shared)
    children, leaves, saved = (np.zeros(count, np.int64) for _ in range(3))
    np.add.at(children, parent[nodes], 1)
    leaves[nodes] = children[nodes] == 0
    saved[nodes] = (members[nodes] - 1) * tokens[nodes]
    by_depth = nodes[np.argsort(-depth[nodes], kind="stable")]
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])

    path_of: dict[int, bytes] = {}
    columns: dict[str, list] = {f.name: [] for f in _NODE}
    for i, way in zip((0, len(conv) - 1), ways):
        path = None
        for k, slot in enumerate(way.tolist()):
            above, path = path, hashlib.blake2b((path or b"") + (keys[offsets[i] + k - 1].tobytes() if k else b""), digest_size=16).digest()
            part = 0 if slot in path_of else 1
            path_of[slot] = path
            row = (smallest[slot], k, None, part * members[slot], part * children[slot], part * leaves[slot], part * saved[slot], tokens[slot], conv[i])
            for name, value in zip(columns, (*row, ends[ending[slot]] if ending[slot] >= 0 else None, path, above)):
                columns[name].append(value)
    below = shared[parent[nodes]]
    inner = {
        "conv_id": smallest[nodes], "depth": depth[nodes], "parent_conv_id": pa.array(smallest[parent[nodes]], mask=below), "n_convs": members[nodes],
        "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends": pa.array([ends[i] if i >= 0 else None for i in ending[nodes].tolist()], pa.string()),
        "parent_path": pa.array([path_of.get(p) for p in parent[nodes].tolist()], pa.binary()),
    }
    whole = []
    for f in _NODE:
        rest = inner.get(f.name)
        rest = pa.nulls(len(nodes), f.type) if rest is None else pa.array(rest) if isinstance(rest, np.ndarray) else rest
        whole.append(pa.concat_arrays([pa.array(columns[f.name], f.type), rest]))
    return pa.RecordBatch.from_arrays(whole, schema=_NODE)


def _nodes_of_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if batches:
        rows = pa.Table.from_batches(batches).combine_chunks()
        lists = rows["turns"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        offsets = np.concatenate([[0], np.cumsum(rows["length"].to_numpy())]).astype(np.int64)
        a, b, size = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in lists.flatten().flatten())
        found = shard_nodes(rows["conv_id"].to_numpy(), rows["copies"].to_numpy(), rows["ends"].to_pylist(), offsets, np.stack([a, b], axis=1), size)
        for i in range(0, found.num_rows, 50_000):
            yield found.slice(i, 50_000)


def _equal_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by list and conv_id: each list's smallest conv_id, its number of
    conversations, and the digest of all their ids.  Ids pass as a stream."""
    known, first, copies, digest = None, 0, 0, None
    row = lambda: pa.RecordBatch.from_pydict({"conv_id": [first], "copies": [copies], "ends": [digest.hexdigest()]})
    out: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (batch[c].to_numpy() for c in ("a", "b", "conv_id"))
        cuts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1), len(ids)]
        for i, j in zip(cuts[:-1], cuts[1:]):
            text = ",".join(map(str, ids[i:j].tolist())).encode()
            if known == (a[i], b[i]):
                digest.update(b"," + text)
                copies += int(j - i)
            else:
                if known:
                    out.append(row())
                known, first, copies, digest = (a[i], b[i]), int(ids[i]), int(j - i), hashlib.sha256(text)
        if out:
            yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
            out = []
    if known:
        yield row()


def _merged(parts: DataFrame) -> DataFrame:
    """The nodes that several shards may hold, complete, one row for each ``path``."""
    total = lambda *names: [F.sum(c).alias(c) for c in names]
    nodes = parts.groupBy("path").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "along", "parent_path")), *(F.max(c).alias(c) for c in ("depth", "size", "ends")),
        *total("n_convs", "n_children", "n_leaves", "saved_tokens"),
    )
    nodes = written(nodes, "prefix_trie")
    shared_children = nodes.where("parent_path is not null").groupBy(F.col("parent_path").alias("path")).agg(F.count("*").alias("more"))
    nodes = nodes.join(shared_children, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = nodes.select(
        "path",
        F.col("along").alias("owner"),
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    # Each node counts on one of the ways through it; what lies below a node is then the rest of all ways through it.
    onward = Window.partitionBy("along").orderBy(F.col("depth").desc())
    counted = lambda c: F.sum(F.when(F.col("along") == F.col("owner"), F.col(c)).otherwise(0)).over(onward)
    rest = parts.select("path", "along", "depth").join(own, "path").select("path", counted("leaves").alias("n_leaves"), counted("saved").alias("saved_tokens"))
    below = rest.groupBy("path").agg(*total("n_leaves", "saved_tokens"))
    parents = nodes.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("n_leaves", "saved_tokens").join(below, "path").join(parents, "parent_path", "left")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening is a sequence of first turns, by role and text; the empty one is the
    root.  Its members are the conversations that begin with it.  Returned are:
    conv_id (the smallest member), depth (its turns), parent_conv_id (of the opening
    with one turn less), n_convs (members), n_children, n_leaves (openings below it, or
    itself, that nothing continues), saved_tokens (characters that needn't be stored or
    processed again, here and below, when members share each opening's last turn) and ends_sha256 (digest of the
    ids of members that end here, ascending, joined by commas).

    Turns are taken by ``turn``, nulls first, and equal ones in the order of their
    hashes.  Null roles and texts count as empty.  ``conversations`` (conv_id) adds those without any
    turn, which end at the root.  Rows without a conv_id are left out, and an
    empty table has no nodes.  Texts are never shuffled, only 24 bytes a turn.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).alias("size"))
    lists = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    lists = lists.select("conv_id", F.transform("t", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("turns"))
    if conversations is not None:
        everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        none = F.array().cast(lists.schema["turns"].dataType)
        lists = everyone.join(lists, "conv_id", "full").withColumn("turns", F.coalesce("turns", none))
    lists = written(lists, "prefix_trie")

    names = lists.select(F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b"), "conv_id")
    groups = names.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_equal_lists, "conv_id long, copies long, ends string")
    distinct = written(groups.join(lists, "conv_id").withColumn("length", F.size("turns").cast("long")), "prefix_trie")
    shards = int(distinct.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]) // SHARD_TURNS
    shards = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    nodes = written(distinct.repartitionByRange(shards, "turns").sortWithinPartitions("turns").mapInArrow(_nodes_of_shard, _NODE_KIND), "prefix_trie")

    shared = written(_merged(nodes.where("path is not null")), "prefix_trie")
    single = nodes.where("path is null")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    parents = shared.where("n_children > 0").select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent"), F.col("n_children").alias("n"))
    below = join_group_summary(single.where("parent_path is not null"), parents, "parent_path", "n").withColumn("parent_conv_id", F.col("parent"))
    every = single.where("parent_path is null").select(columns).union(below.select(columns)).union(shared.select(columns))
    return every.withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_CONVERSATION))).drop("ends")
