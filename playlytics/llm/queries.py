"""Each corpus operation applied to the tables of a folder, with its usual
parameters: functions of (spark, folder) that return one row per document or
page, or one per finding."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm import quality, token_store, toxicity
from playlytics.llm.decontamination import find_contamination
from playlytics.llm.exact_dedup import exact_duplicates
from playlytics.llm.license_scan import scan_licenses
from playlytics.llm.near_dedup import near_duplicates
from playlytics.llm.pii import KINDS, find_pii, train_pii
from playlytics.llm.pii_examples import labelled_lines
from playlytics.llm.source_mix import mix_sources
from playlytics.llm.tables import read_documents
from playlytics.llm.url_filter import judge_urls
from playlytics.llm.warc import base32_sha1, page_of, read_warc, write_pages
from playlytics.workspace import run_folder


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON from ``folder``, or from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _held_out(parts: int, part: int) -> Column:
    """One in ``parts`` documents, by the CRC-32 of the id as text; never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def _learnable(spark: SparkSession, root: str, label: str, held_out: Column) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet").where(~held_out).select("doc_id", F.col(label).alias("label"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License notices of each document: places of the plain names, all labels, and the surest match."""
    found = scan_licenses(read_documents(spark, root))
    base = F.filter("matches", lambda m: m["base"])
    labels = lambda m: F.array_join(F.array_sort(F.array_distinct(m["label"])), ",")
    return found.withColumn("plain", base).select(
        "doc_id",
        "n_words",
        F.size("plain").cast("long").alias("n_base"),
        F.array_min("plain.first_word").alias("first_word"),
        F.array_max("plain.first_word").alias("last_word"),
        labels(F.col("plain")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.confidence"), F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return find_contamination(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned without a held-out quarter."""
    docs, held_out = read_documents(spark, root), _held_out(4, 2)
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, _learnable(spark, root, "toxic", held_out)))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), F.size("segments").alias("n_segments")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by host rules and by rules mined from them."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the one that stays of those with the same text."""
    return exact_duplicates(read_documents(spark, root))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Documents written as token ids and read back: place, length and checksum of each."""
    path = run_folder(spark, "token_files")
    token_store.write_tokens(read_documents(spark, root), path, tokenizer_definition())
    return token_store.with_checksum(token_store.read_tokens(spark, path))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document, its group of near duplicates, and whether it is the one that stays."""
    return near_duplicates(read_documents(spark, root))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of each document: counts and digest of the regular ones, and all spans."""
    found = find_pii(read_documents(spark, root), train_pii(labelled_lines()))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    place = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
    ranked = F.transform(F.concat("base", "learned"), lambda s: F.struct(s["start"], place[s["kind"]].alias("place"), s["end"], s["kind"]))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in KINDS), F.sha2(named(F.col("base")), 256).alias("base_sha256"), named(F.array_sort(ranked)).alias("spans")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix of the sources to target weights takes, in words."""
    return mix_sources(read_documents(spark, root))[0].select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned without a held-out third."""
    docs, held_out = read_documents(spark, root), _held_out(3, 1)
    scores = quality.score_quality(docs, quality.train_quality(docs, _learnable(spark, root, "quality", held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC archives and read back: each one's record, with the size and digest of its payload."""
    path = run_folder(spark, "page_archives")
    write_pages(spark.read.parquet(f"{root}/pages.parquet"), path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return read_warc(spark, path).select(
        page_of(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.coalesce(base32_sha1(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type",
        page_of(F.col("refers_to")).alias("refers_to"),
    )
