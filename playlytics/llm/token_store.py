"""Token ids of documents in compressed files with access to single documents.

A store is a folder with two tables.  ``dictionary`` has one row: the SHA-256
and the bytes of a zstandard dictionary trained on serialized id arrays, and
the width of an id in bytes.  Each row of ``chunks`` holds some documents in
ascending order of doc_id: the dictionary's hash, the ids of the documents,
their token counts, where each one begins in ``payload``, and the payload, in
which every document is compressed on its own.  A short document is thus read
by slicing and decompressing a few bytes, and shares its statistics with the
others through the dictionary.

Spark writes the files, so a store can lie wherever Spark can write, and a
task that is lost leaves nothing behind.
"""

from __future__ import annotations

import hashlib
import json
import string
import struct
import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE tokenizers cut a text before merging.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: How a byte-level vocabulary writes a space.
SPACE = "\u0120"

#: A run of such characters at the end of a word is one piece.
ENDS = string.punctuation

CHUNK_FIELDS = "part int, chunk int, dictionary string, doc_ids array<long>, tokens array<long>, offsets array<long>, payload binary"


@dataclass(frozen=True)
class StoreFormat:
    """Parameters: id that ends each document, dictionary size, how many
    documents the dictionary is trained on and how many of their first
    characters, payload bytes and documents per chunk, and compression level."""

    end_id: int = 2
    dictionary_bytes: int = 64 * 1024
    dictionary_docs: int = 2000
    dictionary_chars: int = 4096
    chunk_bytes: int = 1 << 20
    chunk_docs: int = 4096
    level: int = 3


class TextEncoder:
    """Token ids of texts as bytes, little-endian.

    Words repeat, so the ids of each word are kept and reused.  That holds for
    byte-level BPE, which merges within the pieces of :data:`PIECES` only; any
    other tokenizer encodes whole texts.
    """

    #: Bytes for the words that are kept and their ids.  Frequent ones come early, so later ones are worked out each time.
    KEPT_BYTES = 192 << 20
    #: Bytes that each entry of a dict takes itself.
    ENTRY_BYTES = 64

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        parts = json.loads(definition)
        cut = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            parts["model"]["type"] == "BPE"
            and not parts.get("normalizer")
            and (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex")) == ("ByteLevel", False, True)
        )
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.room = self.KEPT_BYTES
        self.pieces = _Pieces(self)
        self.words = _Words(self)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def keep(self, kept: dict[str, bytes], piece: str, ids: bytes) -> bytes:
        """``ids``, which are kept as those of ``piece`` if there is room."""
        size = self.ENTRY_BYTES + sys.getsizeof(piece) + sys.getsizeof(ids)
        if size <= self.room:
            self.room -= size
            kept[piece] = ids
        return ids

    def piece(self, piece: str) -> bytes:
        # The vocabulary writes each byte as a letter; printable ASCII but the space stands for itself.
        plain = piece.isascii() and piece.isprintable()
        letters = piece.replace(" ", SPACE) if plain else piece.encode().decode("latin-1").translate(self.letters)
        return self.packed([t.id for t in self.model.tokenize(letters)])

    def by_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        if not self.by_piece or any(s in text for s in self.special):
            return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, space, rest = text.partition(" ")
        try:
            return self.by_pieces(first) + (b"".join(map(self.words.__getitem__, rest.split(" "))) if space else b"")
        except _WhiteSpaceRun:
            return self.by_pieces(text)


class _WhiteSpaceRun(Exception):
    """A space is followed by more white space, so the text can't be cut at it."""


class _Pieces(dict):
    """Ids of a piece, other than those that :class:`_Words` keeps."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        if piece[0] == " " and piece[1:].isalpha():
            return self.encoder.words[piece[1:]]
        return self.encoder.keep(self, piece, self.encoder.piece(piece))


class _Words(dict):
    """Ids of a word with one space before it."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            return self.encoder.keep(self, word, self.encoder.piece(" " + word))
        if not word or word[0].isspace():
            raise _WhiteSpaceRun
        letters = word.rstrip(ENDS)
        if letters.isalpha():
            return self[letters] + self.encoder.pieces[word[len(letters) :]]
        return self.encoder.by_pieces(" " + word)


def _byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others follow from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def train_dictionary(docs: DataFrame, definition: str, fmt: StoreFormat) -> bytes:
    """A dictionary from the beginnings of at most ``dictionary_docs`` documents of any
    length, drawn by a hash; empty when there is too little to learn from."""
    beginnings = docs.where("text <> ''").select(F.substring("text", 1, fmt.dictionary_chars).alias("text"), F.xxhash64("doc_id").alias("draw"))
    # The hashes alone tell which texts to fetch.
    draws = beginnings.select("draw").orderBy("draw").limit(fmt.dictionary_docs)
    last = draws.agg(F.max("draw").alias("last")).first()["last"]
    encoder = TextEncoder(definition)
    samples = [encoder.encode(r["text"]) for r in beginnings.where(F.col("draw") <= last).limit(fmt.dictionary_docs).collect()]
    try:
        return zstandard.train_dictionary(fmt.dictionary_bytes, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, definition: str, fmt: StoreFormat = StoreFormat()) -> None:
    """Write the ids of all rows of ``docs`` (doc_id, text) to a new store at ``path``.

    ``definition`` is the JSON of a tokenizer.  A null text is empty: only its
    end id is written.  Rows without a doc_id come first; repeated rows are
    written each.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, definition, fmt)
    name = hashlib.sha256(dictionary).hexdigest()
    width = TextEncoder(definition).width
    spark.createDataFrame([(name, dictionary, width)], "sha256 string, dictionary binary, id_bytes int").write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(definition)

    def chunks(batches):
        from pyspark import TaskContext

        encoder = _encoder(shared.value)
        compressor = zstandard.ZstdCompressor(level=fmt.level, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        end = encoder.packed([fmt.end_id])
        part, chunk = TaskContext.get().partitionId(), 0
        ids, tokens, offsets, payload = [], [], [], bytearray()

        def flushed():
            columns = [[part], [chunk], [name], [ids], [tokens], [offsets], [bytes(payload)]]
            kinds = [pa.int32(), pa.int32(), pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in CHUNK_FIELDS.split(", ")]
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                coded = encoder.encode(text.as_py() or "") + end
                ids.append(doc_id)
                tokens.append(len(coded) // encoder.width)
                offsets.append(len(payload))
                payload += compressor.compress(coded)
                if len(payload) >= fmt.chunk_bytes or len(ids) >= fmt.chunk_docs:
                    yield flushed()
                    chunk += 1
                    ids, tokens, offsets, payload = [], [], [], bytearray()
        if ids:
            yield flushed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNK_FIELDS).write.option("compression", "none").parquet(f"{path}/chunks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    chunks = spark.read.parquet(f"{path}/chunks")
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    counted = chunks.select("part", "chunk", F.aggregate("tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = counted.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.sum("n").over(before(Window.orderBy("part"))).alias("parts_before"))
    within = F.sum("n").over(before(Window.partitionBy("part").orderBy("chunk")))
    starts = counted.withColumn("chunks_before", within).join(parts, "part").select(
        "part", "chunk", (F.coalesce("parts_before", F.lit(0)) + F.coalesce("chunks_before", F.lit(0))).alias("start")
    )

    def documents(batches):
        data, width = dictionary["dictionary"], dictionary["id_bytes"]
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data)) if data else None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != dictionary["sha256"]:
                    raise ValueError("a chunk was written with another dictionary")
                tokens = np.array(row["tokens"], np.int64)
                bounds = [*row["offsets"], len(row["payload"])]
                ids = [
                    np.frombuffer(reader.decompress(row["payload"][a:b]), f"<u{width}").astype("<u4").tobytes()
                    for a, b in zip(bounds[:-1], bounds[1:])
                ]
                starts_at = row["start"] + np.cumsum(tokens) - tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts_at), pa.array(tokens), pa.array(ids, pa.large_binary()).cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return chunks.join(starts, ["part", "chunk"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ids_crc32, the CRC-32 of ``ids``, in their place."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
