"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; linked documents form groups, and the smallest
``doc_id`` of a group stays.

1. Documents with the same shingle set form a class, and only one document of
   each class is compared.  A MinHash signature, cut into bands, brings
   similar classes into common buckets.  Buckets with the same members count once.
2. The members of a bucket meet in one task.  Each is compared with those that share one of
   its rare shingles and that it isn't connected to yet: the signatures batch by batch, giving up a pair as
   soon as the posterior probability that it reaches the threshold falls below
   the chosen miss probability; survivors are verified on the full sets.
   A bucket yields at most one link per member, not all pairs.
3. Buckets too large for one task are dealt into tiles that share some members.
   What is still unconnected afterwards is compared with every tile.
4. The links are joined into connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.tables import connected_components, join_group_summary, rows_with_ids, written
from playlytics.llm.words import WHITE_SPACE, blocks, mixed, n_grams, split_words


@dataclass(frozen=True)
class NearDuplicates:
    """Parameters: shingle length in words, similarity (intersection over
    union, in hundredths), bands and rows of the signature, hashes compared at
    a time, probability of giving up a linked pair, shingles and members per tile, and members that all tiles of a bucket share."""

    shingle_words: int = 5
    similarity: int = 75
    bands: int = 32
    rows: int = 5
    batch: int = 32
    miss: float = 1e-4
    tile_shingles: int = 4_000_000
    tile_members: int = 50_000
    shared_members: int = 32


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text of fewer than
    ``n`` words has its whole sequence as one shingle; without words, none."""
    for i, j in blocks(texts):
        words = split_words(texts[i:j], WHITE_SPACE)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(n_grams(words.hash[a:b], max(1, min(n, int(b - a)))))


@cache
def _permutations(k: int) -> tuple[np.ndarray, np.ndarray]:
    values = mixed(np.arange(1, 2 * k + 1, dtype=np.uint64)).astype(np.uint32)
    return values[:k, None], values[k:, None] | np.uint32(1)


def signature(shingles: np.ndarray, k: int) -> np.ndarray:
    """The smallest value of the shingles under each of ``k`` permutations."""
    flip, factor = _permutations(k)
    low = shingles.astype(np.uint32)
    out = np.full(k, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(out, ((low[i : i + 2048] ^ flip) * factor).min(axis=1), out=out)
    return out


@cache
def least_matches(batch: int, total: int, similarity: float, miss: float) -> list[int]:
    """After each batch of compared hashes, the fewest matches with which the
    similarity still reaches the threshold with a posterior probability of at
    least ``miss``, under a uniform prior."""
    out = []
    for n in range(batch, total + 1, batch):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


#: In buckets up to this size every two members are compared.
FEW_MEMBERS = 32


class RareShingles:
    """Finds the members of a bucket that can be linked, by their rarest shingles.

    Members are in ascending order of size.  Order the shingles of each from the
    rarest in the bucket to the most common one.  Two linked sets have so many in common that
    the first common one stands near the start of both.  So pages that share
    a template but too little else never meet, however many there are."""

    def __init__(self, sets: list[np.ndarray], similarity: int):
        size = np.array([len(s) for s in sets])
        _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        member = np.repeat(np.arange(len(sets)), size)
        order = np.lexsort((shingle, count[shingle], member))
        place = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
        ceil = lambda a, b: -(-a // b)
        # A linked set has at least ``similarity`` of the shingles of the larger one, and more of those of the smaller one.
        looked_up = place < np.repeat(size - ceil(similarity * size, 100) + 1, size)
        entered = place < np.repeat(size - ceil(2 * similarity * size, 100 + similarity) + 1, size)
        self.shingle, self.bounds = shingle[order][looked_up], np.concatenate([[0], np.cumsum(np.bincount(member[looked_up], minlength=len(sets)))])
        index = np.argsort(shingle[order][entered], kind="stable")
        self.member = member[entered][index]
        self.starts = np.searchsorted(shingle[order][entered][index], np.arange(len(count) + 1))

    def before(self, i: int) -> np.ndarray:
        """The earlier members that can be linked with member ``i``."""
        wanted = self.shingle[self.bounds[i] : self.bounds[i + 1]]
        start, end = self.starts[wanted], self.starts[wanted + 1]
        if (end - start).sum() > 4 * i:
            return np.arange(i)
        found = [self.member[a:b] for a, b in zip(start.tolist(), end.tolist())]
        found = np.unique(np.concatenate(found))
        return found[: np.searchsorted(found, i)]


def links_within(ids: np.ndarray, sets: list[np.ndarray], p: NearDuplicates) -> list[tuple[int, int]]:
    """(id, smallest id) of every member of one bucket that is connected to another."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    count, size = len(ids), np.array([len(s) for s in sets])
    sketches, sketched = np.empty((count, p.bands * p.rows), np.uint32), np.zeros(count, bool)
    least = least_matches(p.batch, sketches.shape[1], p.similarity / 100, p.miss)
    group, rare = np.arange(count), RareShingles(sets, p.similarity) if count > FEW_MEMBERS else None
    for i in range(1, count):
        rest = rare.before(i) if rare else np.arange(i)
        rest = rest[group[rest] != group[i]]
        rest = rest[100 * size[rest] >= p.similarity * size[i]]
        if not len(rest):
            continue
        for j in (*rest[~sketched[rest]].tolist(), i):
            sketches[j], sketched[j] = signature(sets[j], sketches.shape[1]), True
        matches = np.zeros(len(rest), np.int64)
        for k, needed in enumerate(least):
            part = slice(k * p.batch, (k + 1) * p.batch)
            matches += (sketches[rest, part] == sketches[i, part]).sum(axis=1)
            rest, matches = rest[matches >= needed], matches[matches >= needed]
        for j in rest:
            if group[j] != group[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= p.similarity * (size[i] + size[j] - common):
                    group[group == group[j]] = group[i]
    smallest = {g: ids[group == g].min() for g in np.unique(group)}
    return [(int(a), int(smallest[g])) for a, g in zip(ids, group) if a != smallest[g]]


def _groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, from batches sorted by it."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(table.slice(a, b - a))
            if b < len(keys):
                yield pa.concat_tables(held)
                held = []
    if held:
        yield pa.concat_tables(held)


def fingerprints(docs: DataFrame, p: NearDuplicates) -> DataFrame:
    """doc_id, n_shingles, the digest of the shingle set (null when empty) and
    one bucket key per band, for every row."""

    def run(batches):
        for batch in batches:
            digests, counts, keys = [], [], []
            for s in shingle_sets(batch["text"].to_pylist(), p.shingle_words):
                counts.append(len(s))
                if len(s):
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    bands = n_grams_of_bands(signature(s, p.bands * p.rows).reshape(p.bands, p.rows))
                    keys.append(bands.view(np.int64))
                else:
                    digests.append(None)
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def n_grams_of_bands(bands: np.ndarray) -> np.ndarray:
    """One key for each row of ``bands``, different for equal rows at different places."""
    key = mixed(np.arange(1, len(bands) + 1, dtype=np.uint64))
    for column in bands.T:
        key = mixed(key ^ column.astype(np.uint64))
    return key


def _verified(docs: DataFrame, tiles: DataFrame, p: NearDuplicates) -> DataFrame:
    """Links (a, b) between the members of each tile; ``tiles`` has tile and id."""

    def compare(batches):
        for group in _groups(batches, "tile"):
            ids, first = np.unique(group["id"].to_numpy(), return_index=True)
            found = list(shingle_sets(group["text"].take(pa.array(first)).to_pylist(), p.shingle_words))
            links = links_within(ids, found, p) if len(ids) > 1 else []
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    wanted = written(tiles.select("id").distinct(), "near_duplicates")
    texts = rows_with_ids(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), wanted)
    together = tiles.join(texts, "id").select("tile", "id", "text").repartition("tile").sortWithinPartitions("tile")
    return together.mapInArrow(compare, "a long, b long")


def _buckets(classes: DataFrame, p: NearDuplicates) -> tuple[DataFrame, DataFrame]:
    """(key, id) of the members of buckets that hold several classes, and each
    such bucket's number of members and of tiles.  Of buckets with the same
    members, one is kept."""
    members = classes.select(F.explode("bands").alias("key"), "id", "n_shingles")
    buckets = (
        members.groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.min("id").alias("first"),
            F.max("id").alias("last"),
            F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"),
            F.sum("n_shingles").alias("w"),
        )
        .where("n > 1")
        .groupBy("n", "first", "last", "who")
        .agg(F.min("key").alias("key"), F.ceil(F.greatest(F.first("w") / p.tile_shingles, F.col("n") / p.tile_members)).alias("tiles"))
        .select("key", "n", "tiles")
    )
    return members, buckets


def near_duplicates(docs: DataFrame, p: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id that can be reached over links) and kept.

    A null or empty text has no shingles and is linked with nothing.  Rows
    without a doc_id can't be named: they are linked with nothing, have no
    component and are kept.  Repeated rows share their component.
    """
    prints = written(fingerprints(docs, p), "near_duplicates")
    classes = written(
        prints.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("least"), F.count("*").alias("copies"))
        .select("digest", "copies", F.col("least.doc_id").alias("id"), "least.n_shingles", "least.bands"),
        "near_duplicates",
    )
    members, buckets = _buckets(classes, p)
    buckets = written(buckets, "near_duplicates")
    in_bucket = written(join_group_summary(members.select("key", "id"), buckets, "key", "n"), "near_duplicates")

    # One tile holds a bucket; large buckets have several, and some members are in each of them.
    own = F.pmod(F.xxhash64("id"), "tiles")
    shared = (F.col("tiles") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), "n") < p.shared_members)
    at = F.explode(F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).otherwise(F.array(own)))
    tiles = in_bucket.select("key", "id", at.alias("at")).select(F.xxhash64("key", "at").alias("tile"), "id")
    links = written(_verified(docs, tiles, p), "near_duplicates")

    large = in_bucket.where("tiles > 1")
    if not large.isEmpty():
        links = links.union(written(_verified(docs, _leftover_tiles(large, links), p), "near_duplicates"))

    components = connected_components(links, "near_duplicates")
    named = classes.select("digest", "copies", "id").join(components, "id", "left")
    named = written(named.select("digest", "copies", F.coalesce("component", "id").alias("component_id")), "near_duplicates")
    alone = prints.where("digest is null or doc_id is null").withColumn("component_id", F.col("doc_id"))
    result = join_group_summary(prints.where("doc_id is not null"), named, "digest", "copies")
    columns = ["doc_id", "n_shingles", "component_id"]
    return result.select(columns).union(alone.select(columns)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _leftover_tiles(large: DataFrame, links: DataFrame) -> DataFrame:
    """Tiles that bring each member of a large bucket that isn't connected to
    the bucket's largest component together with every other member."""
    found = connected_components(links, "near_duplicates")
    placed = large.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("key").agg(F.max(F.struct("size", "component")).alias("main"))
    placed = written(placed.join(main, "key").withColumn("outside", F.col("component") != F.col("main.component")), "near_duplicates")
    # Outsiders are dealt into tiles of their own, and each of these meets each tile of members.
    outside = placed.where("outside").groupBy("key").agg(F.count("*").alias("outsiders"))
    placed = placed.join(outside, "key").withColumn("parts", F.ceil(F.col("outsiders") * F.col("tiles") / F.col("n")))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    inside = placed.withColumn("at", F.pmod(F.xxhash64("id"), "tiles")).withColumn("part", every("parts"))
    outsiders = placed.where("outside").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("at", every("tiles"))
    columns = [F.xxhash64("key", "at", "part").alias("tile"), "id"]
    return inside.select(columns).union(outsiders.select(columns))
