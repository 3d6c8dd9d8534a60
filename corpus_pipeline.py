"""From raw documents to token files for language-model training.

Five stages in order; each works on what the one before kept: toxic documents
go, one document of each group of near duplicates stays, documents that hold
benchmark passages go, the sources are mixed to their target weights, and the
mix is written as token ids.  Every stage's result is written and read back,
so a lost executor costs part of one stage.

Null texts count as empty, rows without a doc_id stay until the last stage,
and extra columns pass through to the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm import token_store
from playlytics.llm.decontamination import find_contamination
from playlytics.llm.near_dedup import near_duplicates
from playlytics.llm.queries import tokenizer_definition
from playlytics.llm.source_mix import mixed_documents
from playlytics.llm.tables import read_documents, written
from playlytics.llm.toxicity import train_toxicity, without_toxic
from playlytics.workspace import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't toxic, by a model of the folder's labels."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return without_toxic(docs, train_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """What the sources contribute at their target weights: a row for each use of a document, or for each run of words where only parts are used."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token files' folder, and place, length and checksum of each document in them."""
    path = run_folder(spark, "corpus_tokens")
    token_store.write_tokens(docs, path, tokenizer_definition())
    return token_store.with_checksum(token_store.read_tokens(spark, path)).withColumn("store", F.lit(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the folder's ``documents``; returns the last one's result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
