"""Documents that contain benchmark passages, re-parameterised ones included.

Numbers, names and units are replaced by typed placeholders, so a question
keeps its template when its values are changed.  Windows of the templates of
documents and benchmark items are joined by hash.  For each pair with common
windows, the values behind the placeholders must correspond: an item's value
always stands for the same value in the document.  A document is contaminated
by an item when it holds enough of the item's windows, or a long run of them,
with consistent values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm.tables import written
from playlytics.llm.words import PUNCTUATION, Words, blocks, mixed, n_grams, split_words


@dataclass(frozen=True)
class Contamination:
    """Parameters: words per window, the least words of a window that aren't
    placeholders, the share of an item's windows that makes a document
    contaminated, the words of an excerpt that does so whatever its share, the
    share of an item's values that must be consistent, and log2 of the bits of
    the filter that spares other windows the join."""

    window: int = 8
    least_words: int = 4
    coverage: float = 0.5
    excerpt_words: int = 50
    consistency: float = 0.8
    filter_bits: int = 24


UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons "
    "s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars cent cents euro euros mph kmh degrees"
).split()

NUMBER, NAME, UNIT = (mixed(np.array([k], np.uint64))[0] for k in (1, 2, 3))

def _unit_hashes() -> np.ndarray:
    return np.sort(split_words([" ".join(UNITS)], PUNCTUATION).hash)


def template_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words with placeholders put in, and which words are placeholders.

    A word with a digit first is a number.  A known unit right after a number is
    a unit.  A word with only its first letter in upper case is a name, unless it begins a
    sentence or the text.
    """
    data, start, end = words.data, words.start, words.end
    upper = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    stops = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(b".!?:\n", np.uint8)))])
    before = np.concatenate([[0], end[:-1]])
    number = (data[start] >= 48) & (data[start] <= 57)
    title = (data[start] >= 65) & (data[start] <= 90) & (upper[end] - upper[start] == 1) & (end - start > 1)
    name = title & (stops[start] == stops[before])
    unit = np.isin(words.hash, _unit_hashes()) & np.concatenate([[False], number[:-1]])
    return np.select([number, name, unit], [NUMBER, NAME, UNIT], words.hash), number | name | unit


@dataclass
class Windows:
    """All windows of ``length`` words that lie within one text: the text's
    number, the window's place in it and among all words, the hashes of its
    template and of its literal words, whether it has placeholders, and whether
    enough of its words aren't placeholders for the template to tell something."""

    length: int
    text: np.ndarray
    position: np.ndarray
    first: np.ndarray
    template: np.ndarray
    literal: np.ndarray
    filled: np.ndarray
    telling: np.ndarray


def windows_of(words: Words, template: np.ndarray, slot: np.ndarray, length: int, how: Contamination) -> Windows:
    sizes = np.diff(words.bounds)
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
    position = np.arange(len(text)) - np.searchsorted(text, text)
    first = words.bounds[text] + position
    slots = np.concatenate([[0], np.cumsum(slot)])
    filled = slots[first + length] - slots[first] if len(first) else np.empty(0, np.int64)
    telling = length - filled >= min(how.least_words, length)
    return Windows(length, text, position, first, n_grams(template, length)[first], n_grams(words.hash, length)[first], filled > 0, telling)


def _item_windows(benchmark: DataFrame, how: Contamination) -> DataFrame:
    """One row per window and hash to find it by: item_id, item_position, words,
    window, part (equal for equal windows), telling, and slots (the placeholders'
    places and values).

    Items shorter than a window have one window.  A window with too few words
    beside its placeholders is found by its literal words.  So is an item's first window,
    as what stands before it in a document can make a name of its first word.
    """
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.struct([("at", pa.int32()), ("value", pa.int64())]))]
    names = ["item_id", "item_position", "words", "window", "part", "telling", "slots"]

    def run(batches):
        for batch in batches:
            ids, texts = batch["item_id"].to_pylist(), batch["text"].to_pylist()
            for i, j in blocks(texts):
                words = split_words(texts[i:j], PUNCTUATION)
                template, slot = template_words(words)
                sizes, rows = np.diff(words.bounds), []
                for n in range(1, how.window + 1):
                    w = windows_of(words, template, slot, n, how)
                    for k in np.flatnonzero((n == how.window) | (sizes[w.text] == n)):
                        first, telling = w.first[k], bool(w.telling[k])
                        slots = [{"at": int(at), "value": int(words.hash[first + at].view(np.int64))} for at in np.flatnonzero(slot[first : first + n])]
                        by_template, by_words = int(w.template[k].view(np.int64)), int(w.literal[k].view(np.int64))
                        found_by = [by_template] * telling + [by_words] * bool(not telling or w.filled[k] and w.position[k] == 0)
                        rows += [(ids[i + w.text[k]], int(w.position[k]), n, h, found_by[0], telling, slots) for h in found_by]
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kind) for c, kind in enumerate(kinds)], names)

    kind = "item_id long, item_position long, words int, window long, part long, telling boolean, slots array<struct<at:int,value:long>>"
    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(run, kind)


def _document_windows(docs: DataFrame, lengths: list[int], wanted: np.ndarray, how: Contamination) -> DataFrame:
    """doc_id, position, window and values (the hashes of its words) of the
    windows of these lengths whose bit in ``wanted`` is set."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def is_wanted(hashes):
        place = hashes & np.uint64((1 << how.filter_bits) - 1)
        return (shared.value[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def run(batches):
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for i, j in blocks(texts):
                words = split_words(texts[i:j], PUNCTUATION)
                template, slot = template_words(words)
                for n in lengths:
                    w = windows_of(words, template, slot, n, how)
                    for hashes, use in ((w.template, w.telling), (w.literal, w.filled)):
                        hits = np.flatnonzero(use & is_wanted(hashes))
                        if n < how.window:
                            # Such an item is one window, so each wording of it counts once in a document.
                            hits = hits[np.unique(np.stack([w.text[hits].astype(np.uint64), w.literal[hits]]), axis=1, return_index=True)[1]]
                        values = words.hash[w.first[hits][:, None] + np.arange(n)].view(np.int64)
                        columns = [[ids[i + t] for t in w.text[hits]], w.position[hits], hashes[hits].view(np.int64), values.tolist()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "position", "window", "values"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, position long, window long, values array<long>")


def _filter(windows: DataFrame, how: Contamination) -> np.ndarray:
    """A bitmap of fixed size with a bit for each window hash.  Many items fill
    it, which lets more windows through to the join and changes no result."""
    place = F.col("window").bitwiseAND((1 << how.filter_bits) - 1)
    pages = windows.select(F.shiftright(place, 15).alias("page"), place.bitwiseAND(32767).alias("bit"))
    out = np.zeros((max(1, 1 << (how.filter_bits - 15)), 4096), np.uint8)
    for row in pages.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        out[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _telltales(items: DataFrame, found: DataFrame, how: Contamination) -> DataFrame:
    """The windows (item_id, window) of which every reportable match has at least one.

    These are an item's windows that are rarest in the documents: as many as there
    can be besides those that a document needn't have, and the rarest
    of every stretch that an excerpt must cover.  So phrases that many documents and items share bring no pair together."""
    often = found.groupBy("window").agg(F.count("*").alias("n"))
    places = items.join(often, "window", "left").select("item_id", "part", "telling", "item_position", F.coalesce("n", F.lit(0)).alias("n"))
    parts = places.groupBy("item_id", "part").agg(F.max("telling").alias("telling"), F.sum("n").alias("n"))

    def rarest(rows: DataFrame) -> DataFrame:
        item = Window.partitionBy("item_id")
        ranked = rows.withColumns({"rank": F.row_number().over(item.orderBy("n", "part")), "parts": F.count("*").over(item)})
        needed = F.greatest(F.ceil(how.coverage * F.col("parts") - 1e-9), F.lit(1))
        return ranked.where(F.col("rank") <= F.col("parts") - needed + 1).select("item_id", "part")

    # Half of an excerpt's windows always hold a whole stretch of this length.
    stretch = max(1, (how.excerpt_words - how.window + 2) // 2)
    in_stretch = places.groupBy("item_id", F.floor(F.col("item_position") / stretch)).agg(F.min_by("part", F.struct("n", "part")).alias("part"))
    chosen = rarest(parts).union(rarest(parts.where("telling"))).union(in_stretch.select("item_id", "part")).distinct()
    return items.join(chosen, ["item_id", "part"]).select("item_id", "window").distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, how: Contamination = Contamination()) -> DataFrame:
    """(doc_id, item_id, coverage, consistency) for every document that holds a
    benchmark item or a long excerpt of one; clean documents have no row.

    ``coverage`` is the share of the item's windows that the document has, of
    all or of those found by template, whichever is larger.  ``consistency`` is
    the share of the item's values that always stand for the same value.  Both
    are those of the best place.  Null and empty texts hold nothing; rows
    without an id are left out.
    """
    items = written(_item_windows(benchmark.where("item_id is not null"), how), "decontamination")
    lengths = sorted({how.window, *(r["words"] for r in items.select("words").distinct().collect())})
    found = written(_document_windows(docs.where("doc_id is not null"), lengths, _filter(items, how), how), "decontamination")
    part, telling_part = F.col("part"), F.when(F.col("telling"), F.col("part"))
    sizes = items.groupBy("item_id").agg(F.countDistinct(part).alias("windows"), F.countDistinct(telling_part).alias("telling_windows"))
    pairs = F.transform("slots", lambda s: F.struct(s["value"].alias("theirs"), F.get("values", s["at"]).alias("ours")))
    pairs_to_test = written(found.join(_telltales(items, found, how), "window").select("doc_id", "item_id").distinct(), "decontamination")
    matches = found.join(pairs_to_test.join(items, "item_id"), ["doc_id", "window"]).select(
        "doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift"), "item_position", "words", "part", "telling", pairs.alias("pairs")
    )
    # Words of a copy keep their distance to the item's, so its matches share a shift and follow each other.
    copy = Window.partitionBy("doc_id", "item_id", "shift")
    run = F.col("item_position") - F.dense_rank().over(copy.orderBy("item_position"))
    matches = written(matches.withColumns({"run": run, "size": F.count("*").over(copy)}), "decontamination")
    place = lambda kind, shift, run: F.struct(F.lit(kind).alias("kind"), shift.cast("long").alias("shift"), run.cast("long").alias("run"))
    none = F.lit(0)
    exact = matches.withColumn("place", F.explode(F.array(place("copy", F.col("shift"), none), place("run", F.col("shift"), F.col("run")))))
    # Words put in or left out change the shift: the document as a whole has each window once, from the longest copy.
    best = F.min(F.struct(-F.col("size"), "shift", "item_position", "words", "telling", "pairs")).alias("m")
    whole = matches.groupBy("doc_id", "item_id", "part").agg(best).select("doc_id", "item_id", "part", "m.*", place("document", none, none).alias("place"))
    columns = ["doc_id", "item_id", "place", "item_position", "words", "part", "telling", "pairs"]
    held = exact.select(columns).union(whole.select(columns))
    keys = ["doc_id", "item_id", "place"]
    covered = held.groupBy(keys).agg(
        F.countDistinct(part).alias("common"),
        F.countDistinct(telling_part).alias("telling_common"),
        (F.max(F.col("item_position") + F.col("words")) - F.min("item_position")).alias("length"),
    )
    values = held.select(*keys, F.explode("pairs").alias("v")).groupBy(*keys, "v.theirs").agg((F.min("v.ours") == F.max("v.ours")).cast("double").alias("same"))
    consistent = values.groupBy(keys).agg(F.avg("same").alias("consistency"))
    coverage = F.greatest(F.col("common") / F.col("windows"), F.try_divide("telling_common", "telling_windows"))
    result = covered.join(sizes, "item_id").join(consistent, keys, "left").withColumns(
        {"coverage": coverage, "consistency": F.coalesce("consistency", F.lit(1.0))}
    )
    long_run = (F.col("place.kind") == "run") & (F.col("length") >= how.excerpt_words)
    enough = ((F.col("coverage") >= how.coverage) | long_run) & (F.col("consistency") >= how.consistency)
    return result.where(enough).groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "consistency")).alias("best")).select("doc_id", "item_id", "best.*")
