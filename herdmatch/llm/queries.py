"""The corpus operators over a folder of tables, with production settings and compact results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdmatch.llm.divergence import source_divergence
from herdmatch.llm.embeddings import linked_vectors
from herdmatch.llm.licenses import license_notices
from herdmatch.llm.mixing import mixture
from herdmatch.llm.packing import pack, token_pieces
from herdmatch.llm.quality import judge_hosts
from herdmatch.llm.shared_lines import drop_shared_lines
from herdmatch.llm.simhash import near_duplicates
from herdmatch.llm.substring_dedup import remove_repeated_passages
from herdmatch.llm.suffix_dedup import remove_repeated_bytes
from herdmatch.llm.urls import judge_urls


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    plan = mixture(_documents(spark, folder, "doc_id", "source", "text"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                       "source", "finish_time")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals of each document, and whether it and its host pass."""
    return judge_hosts(_documents(spark, folder, "doc_id", "source", "text")).drop("text")


def without_earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier documents hold."""
    cut = remove_repeated_passages(_documents(spark, folder, "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = near_duplicates(_documents(spark, folder, "doc_id", "text"), shingle=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that stand earlier."""
    cut = remove_repeated_bytes(_documents(spark, folder, "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(_documents(spark, folder, "doc_id", "text"), vocabulary)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of each embedding at a cosine of 0.9 or more."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), least=0.9)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that each document carries."""
    found = license_notices(_documents(spark, folder, "doc_id", "text"))
    return found.select("doc_id", "license", "license_score", "licenses")


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its likeness to allowed and blocked ones."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def source_word_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each apart."""
    return source_divergence(_documents(spark, folder, "lang", "source", "text"))


def without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that three documents or more share."""
    cut = drop_shared_lines(_documents(spark, folder, "doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
