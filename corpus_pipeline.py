"""Prepare a corpus for training: filter, deduplicate, mask, mix and pack all documents.

Each stage takes the documents that the one before kept, as (spark, docs,
tables), and returns a table that is stored before the next stage reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.llm import mixing, packing, quality, secrets, simhash
from schoolscope.session import work_path
from schoolscope.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets by a mark; no document goes."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in training order."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document's tokens in training sequences that keep to the stored order."""
    placed = docs.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    return packing.pack_documents(placed, order=("file", "place"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the last stage's table."""
    docs = read_table(spark, tables, "documents")
    folder = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(k))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
