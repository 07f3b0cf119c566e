"""From raw documents to packed training sequences, in five stages that each store their result.

``run(spark, folder)`` reads ``documents`` below ``folder`` and returns the packed pieces. The tokenizer is
``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdmatch.llm.mixing import mixed_documents
from herdmatch.llm.packing import pack, token_pieces
from herdmatch.llm.quality import judge_hosts
from herdmatch.llm.simhash import near_duplicates
from herdmatch.llm.suffix_dedup import remove_repeated_bytes
from herdmatch.sources.scratch import stored


def keep_good_hosts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules, and those of failing hosts."""
    return judge_hosts(docs).where("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group; rows without an id stay."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that stand earlier and counts characters anew; empty texts go."""
    left = remove_repeated_bytes(docs).where("length(kept) > 0")
    # A cut may fall inside a character; what is left of it becomes a replacement character.
    left = left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    return left.withColumn("n_chars", F.length("text")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents by source weight; short sources repeat up to three times."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their place in sequences of 4096 tokens."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good_hosts),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over ``documents`` below ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
