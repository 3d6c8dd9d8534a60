"""Mixing the sources of a corpus to target weights.

The words of each source form one stream, cut into blocks of fixed length.
Every source gets a number of words to contribute.  Its slots are drawn into
the output shards, so that the source counts of a shard follow a multinomial
draw while the totals stay at their targets.  A pseudorandom permutation of
the source's block indices says which block fills each slot, and the blocks
are joined by index.  Where a source contributes more than it has, each of its
blocks is used once before any is used again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """Parameters: the sources' weights, repeating in the order of their
    names; output size as a share of all words; how often a source may be used;
    words per block; slots per output shard; rows per group when documents or
    blocks are numbered; and a seed."""

    weights: Sequence[int] = (5, 2, 1)
    share: float = 1.5
    most_uses: int = 2
    block_words: int = 512
    shard_slots: int = 4096
    group_rows: int = 10_000
    seed: int = 1


def _source_key(source: Column) -> Column:
    """A key that is never null and keeps null apart from every name."""
    return F.when(source.isNull(), "-").otherwise(F.concat(F.lit("+"), source))


def _row() -> Column:
    """Tells different documents apart."""
    return F.xxhash64("doc_id", "source", "text")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, its key, the number of words, and ``row``, which tells different rows apart."""
    return docs.select(
        "doc_id",
        "source",
        _source_key(F.col("source")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _row().alias("row"),
    )


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """One row per source: key, source_size and target, in words.

    Sources share the output by weight.  A target stops at ``most_uses`` times
    the source's size, and the others share what it leaves.  Taken in the order
    in which they reach that limit, a source is at it when its own share of
    what the earlier ones left would exceed it.
    """
    weights = F.array(*(F.lit(float(w)) for w in mix.weights))
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("ratio", "key")
    sources = (
        sizes.groupBy("key", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(mix.weights)))
        .withColumn("limit", mix.most_uses * F.col("source_size").cast("double"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
    )
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * mix.share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = (
        sources.withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("at_limit", F.col("ratio") <= F.col("level"))
        .withColumn("level", F.min(F.when(~F.col("at_limit"), F.struct("ratio", "key", "level"))).over(every)["level"])
    )
    target = F.when(F.col("at_limit"), F.col("limit")).otherwise(F.col("level") * F.col("weight"))
    return shared.select("key", "source_size", target.alias("target"))


def block_slots(targets: DataFrame, mix: Mix) -> DataFrame:
    """One row per slot of the output: shard, place in it, source key, use (0
    for the first time through the source), block, and the words taken from its start.

    A use of a source goes through its full blocks in the order of a hash that depends on the
    seed.  Blocks are dealt into groups by that hash and numbered within each, so no task orders all blocks
    of a large source.  A short last block comes last in each use, so the
    words before a slot are a multiple of the block length.
    """
    length, most = F.lit(mix.block_words), F.lit(mix.group_rows)
    use = targets.withColumn("use", F.explode(F.sequence(F.lit(0), F.lit(mix.most_uses - 1))))
    rest = F.round("target").cast("long") - F.col("use") * F.col("source_size")
    use = use.withColumn("words", F.least(rest, "source_size")).where("words > 0")
    use = use.withColumns({"blocks": F.ceil(F.col("source_size") / length), "full": F.floor(F.col("source_size") / length)})
    # Two steps, so that no task makes all blocks of a large source.
    parts = use.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("blocks") - 1) / most)))).repartition("key", "use", "part")
    first = F.col("part") * most
    blocks = parts.withColumn("block", F.explode(F.sequence(first, F.least(first + most, F.col("blocks")) - 1)))
    draw = F.xxhash64("key", "use", "block", F.lit(mix.seed))
    # The hash as a share of its range, so that groups follow each other in its order.
    group = F.floor((draw / F.lit(2.0**64) + 0.5) * (F.floor(F.col("full") / most) + 1))
    blocks = blocks.withColumns({"draw": draw, "group": F.when(F.col("block") == F.col("full"), F.lit(-1)).otherwise(group)})
    blocks = written(blocks.select("key", "use", "block", "full", "words", "draw", "group"), "source_mix")
    earlier = F.sum("n").over(Window.partitionBy("key", "use").orderBy("group").rowsBetween(Window.unboundedPreceding, -1))
    groups = blocks.where("group >= 0").groupBy("key", "use", "group").agg(F.count("*").alias("n")).select("key", "use", "group", F.coalesce(earlier, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("key", "use", "group").orderBy("draw", "block")) - 1
    slots = blocks.withColumn("within", within).join(groups, ["key", "use", "group"], "left")
    slots = slots.withColumn("slot", F.when(F.col("group") < 0, F.col("full")).otherwise(F.col("before") + F.col("within")))
    shards = targets.agg(F.ceil(F.sum("target") / (mix.block_words * mix.shard_slots)).alias("shards"))
    place = F.xxhash64("draw", F.lit(1))
    return slots.join(F.broadcast(shards)).select(
        F.pmod(place, "shards").alias("shard"),
        place.alias("place"),
        "key",
        "use",
        "block",
        F.least(length, F.col("words") - F.col("slot") * length).alias("taken"),
    ).where("taken > 0")


def _positions(sizes: DataFrame, mix: Mix) -> DataFrame:
    """``sizes`` with ``start``, the number of words before the document in its
    source's stream.  Documents are summed up in groups, then the groups, so
    that no task orders a whole source."""
    groups = 1 + sizes.count() // mix.group_rows
    grouped = sizes.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = grouped.groupBy("key", "group").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(earlier(Window.partitionBy("key").orderBy("group")))
    within = F.sum("size").over(earlier(Window.partitionBy("key", "group").orderBy("row")))
    return (
        grouped.withColumn("within", F.coalesce(within, F.lit(0)))
        .join(totals.select("key", "group", F.coalesce(before, F.lit(0)).alias("before")), ["key", "group"])
        .withColumn("start", F.col("before") + F.col("within"))
        .drop("group", "within", "before")
    )


def taken_ranges(placed: DataFrame, slots: DataFrame, mix: Mix) -> DataFrame:
    """The parts of documents that the slots take: key and start of the
    document, shard, place, use, and the range of its words (``low`` up to ``high``)."""
    length = mix.block_words
    last = F.floor((F.col("start") + F.col("size") - 1) / length)
    pieces = placed.where("size > 0").select(
        "key", "start", "size", "row", F.explode(F.sequence(F.floor(F.col("start") / length), last)).alias("block")
    )
    low = F.greatest(F.col("block") * length - F.col("start"), F.lit(0))
    high = F.least(F.col("block") * length + F.col("taken") - F.col("start"), "size")
    joined = pieces.join(slots, ["key", "block"]).withColumns({"low": low, "high": high})
    return joined.where("high > low").select("key", "start", "row", "shard", "place", "use", "low", "high")


def mix_sources(docs: DataFrame, mix: Mix = Mix()) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the mix, and the ranges of words that the mix takes.

    The first has one row per row of ``docs``: doc_id, size, source_size,
    target (its source's, in words), taken (words the mix takes from the
    document, repeats counted), key, start and row.  A null text has no words,
    and rows without a source form a source of their own, the last in order.
    The second is described at :func:`taken_ranges`.
    """
    sizes = written(document_sizes(docs), "source_mix")
    targets = written(source_targets(sizes, mix), "source_mix")
    placed = written(_positions(sizes, mix), "source_mix")
    slots = written(block_slots(targets, mix), "source_mix")
    ranges = written(taken_ranges(placed, slots, mix), "source_mix")
    taken = ranges.groupBy("key", "start").agg(F.sum(F.col("high") - F.col("low")).alias("taken"))
    found = placed.join(taken, ["key", "start"], "left").withColumn(
        "taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    )
    return found.join(targets, "key"), ranges


def _packed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one column, ``doc``, so that no other column gets in its way."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), _row().alias("row"))


def _cut(packed: DataFrame, ranges: DataFrame) -> DataFrame:
    """``doc``, ``range`` and ``text`` for each of the ``ranges`` (low, high) of a
    row: its words from one to the other, with the white space before them.  A range of all words keeps the text as it is."""
    rows = packed.join(ranges, "row")
    # The array of one element holds the split text, so that it is split once and not for each range.
    whole = F.col("doc")["text"]
    words = F.array(F.regexp_extract_all(whole, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)))
    part = lambda w, r: F.array_join(F.slice(w, (r["low"] + 1).cast("int"), (r["high"] - r["low"]).cast("int")), "")
    text = lambda w, r: F.when(F.size(w) == r["high"] - r["low"], whole).otherwise(part(w, r))
    cut = F.transform(words, lambda w: F.transform("ranges", lambda r: F.struct(r.alias("range"), text(w, r).alias("text"))))[0]
    return rows.select("doc", F.explode(cut).alias("cut")).select("doc", "cut.range", "cut.text")


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: one row for each run
    of consecutive words that a use of a document takes, with the white space
    before them.  Words on either side of a gap are never joined.  A document taken
    whole keeps its text as it is; one that isn't taken is left out.  Other columns than
    text and n_chars stay as they are, whatever their names."""
    _, ranges = mix_sources(docs, mix)
    ranges = ranges.groupBy("row", "start", "use").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))
    # A run begins where no range ends and ends where none begins.
    begins = F.filter("ranges", lambda r, i: ~F.get("ranges", i - 1)["high"].eqNullSafe(r["low"]))
    ends = F.filter("ranges", lambda r, i: ~F.get("ranges", i + 1)["low"].eqNullSafe(r["high"]))
    runs = ranges.select("row", "start", "use", F.arrays_zip(begins["low"].alias("low"), ends["high"].alias("high")).alias("ranges"))
    # Rows that are equal throughout share the ranges of one of them.
    one = runs.groupBy("row", "use").agg(F.min(F.struct("start", "ranges")).alias("r")).select("row", "r.ranges")
    rows = _cut(_packed(docs), one)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def mixed_shards(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix as blocks of text in output shards: shard, place (the block's order
    in the shard), source, words and text.

    A shard holds blocks of all sources, as many of each as a multinomial draw gives.  Pieces
    of different documents within a block are joined by an empty line."""
    _, ranges = mix_sources(docs, mix)
    piece = F.struct("low", "high", "start", "shard", "place", "use")
    # Rows that are equal throughout have all their ranges in one.
    rows = _cut(_packed(docs.select("doc_id", "source", "text")).dropDuplicates(["row"]), ranges.groupBy("row").agg(F.sort_array(F.collect_list(piece)).alias("ranges")))
    pieces = rows.select(F.col("doc")["source"].alias("source"), "range.*", "text")
    return pieces.groupBy("shard", "place", "use", "source").agg(
        F.sum(F.col("high") - F.col("low")).alias("words"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "low", "text"))), lambda p: p["text"]), "\n\n").alias("text")
    ).drop("use")
