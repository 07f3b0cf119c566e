"""Removal of lines that many documents share, with DataFrame functions only.

Documents are taken in batches from the largest id down. Sorted runs hold the hash of every line met so far and the
document that keeps it; a batch is merged against the runs, and what they lack becomes a new run.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdmatch.sources.scratch import checkpoint_root, stored

LINE = ["a", "b"]  # two 64-bit hashes name a line
NO_ID = -2 ** 63


class LineRuns:
    """Runs of (a, b, owner) in levels, each bucketed and sorted by the line's hashes; no line is in two runs.

    Joins read bucketed runs where they lie, without a shuffle. Once a level has ``fanout`` runs they are merged
    into one run of the next level, so a line is rewritten once a level and a batch meets few runs.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]

    def _written(self, lines: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.write.bucketBy(self.buckets, *LINE).sortBy(*LINE)
         .option("path", f"{checkpoint_root(self.spark)}/tables/{name}").saveAsTable(name))
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # only the catalogue's entry; the files stay
        return run

    def add(self, lines: DataFrame) -> None:
        """Adds those of ``lines`` (one row a line) that no run holds."""
        for run in [r for level in self.levels for r in level]:
            lines = lines.join(run.select(*LINE), LINE, "left_anti")
        self.levels[0].append(self._written(lines))
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                merged = level[0]
                for run in level[1:]:
                    merged = merged.unionByName(run)
                self.levels[depth] = []
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._written(merged.repartition(self.buckets, *LINE)))

    def lines(self) -> DataFrame:
        """All lines with their owner."""
        first, *others = [r for level in self.levels for r in level]
        for run in others:
            first = first.unionByName(run)
        return first


def line_key(line: Column) -> Column:
    """``line`` without ASCII white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 8) -> DataFrame:
    """``docs`` (doc_id long, text) with ``n_lines``, ``n_dropped`` and ``kept``, which replace columns so named.

    Lines are equal when their keys are (see :func:`line_key`). One of at least ``min_chars`` characters that stands
    in ``min_docs`` documents or more stays in the document with the largest id alone, as often as it stands there.
    ``n_lines`` counts the lines before, ``kept`` is the text of those left.

    A null text is one empty line. Rows that share an id are one document; those without an id are one document too,
    whose id counts as the smallest.
    """
    spark = docs.sparkSession
    doc = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc")
    cuts = docs.select(F.percentile_approx(doc, [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = sum([(F.col("doc") <= F.lit(cut)).cast("int") for cut in cuts], F.lit(0))
    # A text's hash tells rows with one id apart.
    each = docs.select(doc, F.xxhash64("text").alias("body"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keyed = each.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    (keyed.select("doc", "body", "at", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"),
                  batch.alias("batch")).write.partitionBy("batch").parquet(path))
    lines = spark.read.schema("doc long, body long, at int, a long, b long, batch int").parquet(path)

    runs = LineRuns(spark)
    for number in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == number).groupBy(*LINE).agg(F.max("doc").alias("owner")))

    owned = runs.lines().withColumnRenamed("owner", "doc")
    # A line that very many documents hold is dealt to as many as 64 tasks.
    repeats = stored(lines.drop("batch").join(owned, [*LINE, "doc"], "left_anti")
                     .withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(64))))
    shared = (repeats.groupBy(*LINE).agg(F.count_distinct("doc").alias("others"), F.collect_set("part").alias("parts"))
              .where(F.col("others") >= min_docs - 1).select(*LINE, F.explode("parts").alias("part")))
    dropped = (repeats.join(shared, [*LINE, "part"], "left_semi").groupBy("doc", "body")
               .agg(F.collect_set("at").alias("_dropped")))

    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "kept")]
    rows = docs.select(*names, F.split(F.coalesce("text", F.lit("")), "\n").alias("_lines"))
    found = rows.join(dropped, (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("doc"))
                      & (F.xxhash64("text") == F.col("body")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    return found.select(*names, F.size("_lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                        F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept"))
