"""Shared intermediates of one data folder, built lazily once per session.

Many jobs start from the same current tables, joined regions and labelled
grid. :class:`Workspace` builds each of those DataFrames once (lazily; it
does not execute anything by itself) and hands the same plan to every job,
so jobs run in one process share cached results and fitted models.

Durable outputs (the fitted encoding and model, written tables) go below the
session's checkpoint folder (``spark.checkpoint.dir``), the shared location a
cluster names for such files.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel
from pyspark.errors import AnalysisException

from herdmatch.operators import (boosting, candidates, evaluation, features, oversampling, recommend, rules,
                                 sampling, snapshots, zoning)
from herdmatch.sources.scratch import checkpoint_root
from herdmatch.sources.tables import SCHEMAS, Tables, input_files, table_path

# Bumped whenever a stored intermediate changes meaning, so old outputs are
# never read back by newer code.
LAYOUT_VERSION = "3"


# What the stored tables, the encoding and the model are made from.
MODEL_INPUTS = ("region_climate", "region_sites", "breed_traits")


def input_fingerprint(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """Short hash of the named input tables' files, so that changed inputs never reuse older results."""
    files = [input_files(spark, table_path(data_dir, name)) for name in sorted(names)]
    return hashlib.sha1(json.dumps([LAYOUT_VERSION, data_dir, files]).encode()).hexdigest()[:16]


@dataclass
class _Persisted:
    """A result to write and the persisted input to release once it is written."""

    df: DataFrame
    cached: DataFrame


_WORKSPACES: dict[tuple[int, str], "Workspace"] = {}


class Workspace:
    """Lazily built intermediates for one ``(session, data folder)`` as its files are now."""

    def __init__(self, spark: SparkSession, data_dir: str, files: str):
        self.spark = spark
        self.data_dir = data_dir
        self.files = files
        self.tables = Tables(spark, data_dir)
        self.inputs = input_fingerprint(spark, data_dir, MODEL_INPUTS)

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """The workspace of ``data_dir``; a new one once any input file has changed."""
        key, files = (id(spark), data_dir), input_fingerprint(spark, data_dir, SCHEMAS)
        if key not in _WORKSPACES or _WORKSPACES[key].files != files:
            _WORKSPACES[key] = cls(spark, data_dir, files)
        return _WORKSPACES[key]

    def work_dir(self, *parts: str) -> str:
        """A folder for durable outputs made from the model's inputs, below the checkpoint root."""
        return "/".join([checkpoint_root(self.spark), "herdmatch", self.inputs, *parts])

    def stored(self, name: str, build) -> DataFrame:
        """Read table ``name`` from the work folder, writing ``build()`` there first if absent.

        Writing cuts the lineage of long plans and keeps intermediates that
        several jobs (and later sessions) read. A folder without the mark of a
        finished write comes from a stopped run and is rebuilt.
        """
        path = self.work_dir(name)
        if not input_files(self.spark, f"{path}/_SUCCESS"):
            built = build()
            if isinstance(built, _Persisted):
                built.df.write.mode("overwrite").parquet(path)
                built.cached.unpersist()
            else:
                built.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def stored_answers(self, name: str, build, by: str | None = None) -> DataFrame:
        """Like :meth:`stored`, for a table that also depends on the requests; ``by`` names a column to part it by.

        Each of its values has a folder of its own, as valid and failing rows do, and both are replaced together.
        """
        path, built = "/".join([checkpoint_root(self.spark), "herdmatch", self.files, name]), build()
        if not input_files(self.spark, f"{path}/_SUCCESS"):
            built.write.mode("overwrite").partitionBy(*[by] if by else []).parquet(path)
        return self.spark.read.schema(built.schema).parquet(path).select(*built.columns)

    def stream_dir(self, name: str) -> str:
        """Stable folder of stream ``name`` over this data folder (progress and sink tables).

        Unlike :meth:`work_dir` it does not change as the input grows, so a
        stream resumes where it stopped.
        """
        key = hashlib.sha1(self.data_dir.encode()).hexdigest()[:16]
        return "/".join([checkpoint_root(self.spark), "herdmatch", "streams", key, name])

    @cached_property
    def climate_now(self) -> DataFrame:
        return snapshots.current_climate(self.tables.climate)

    @cached_property
    def sites_now(self) -> DataFrame:
        return snapshots.current_sites(self.tables.sites)

    @cached_property
    def joined(self) -> DataFrame:
        return candidates.site_join(self.climate_now, self.sites_now)

    @cached_property
    def stored_regions(self) -> DataFrame:
        """The joined regions as a table: joins with many requests for one region can then be split."""
        return self.stored("regions", lambda: self.joined)

    @cached_property
    def breeds(self) -> DataFrame:
        return candidates.clean_breeds(self.tables.breeds)

    @cached_property
    def presence(self) -> DataFrame:
        return candidates.region_presence(self.tables.climate, self.tables.sites)

    @cached_property
    def grid(self) -> DataFrame:
        return candidates.candidate_grid(self.joined, self.tables.breeds)

    @cached_property
    def labelled(self) -> DataFrame:
        """The grid with rule points and labels (all grid columns kept)."""
        return rules.with_labels(self.grid)

    @cached_property
    def split(self) -> DataFrame:
        """Keys and label of every eligible pair with the ``in_test`` flag, stored."""
        def build() -> DataFrame:
            # The split reads the labelled pairs three times (label counts,
            # bucket counts, flagging); keep them for the duration of the write.
            regions = recommend.complete_regions(self.stored_regions).select("region_id", rules.site_kind().alias("_kind"))
            breeds = recommend.scorable_breeds(self.tables.breeds).select("breed_id", rules.labels_by_kind().alias("_labels"))
            pairs = (candidates.pair_with_breeds(regions, breeds)
                     .select("region_id", "breed_id", F.col("_labels")[F.col("_kind")].alias("suitability_label"), sampling.split_bucket())
                     .persist(StorageLevel.MEMORY_AND_DISK))
            return _Persisted(sampling.stratified_split(pairs, numeric=[]), pairs)

        return self.stored("split", build)

    @cached_property
    def split_pairs(self) -> DataFrame:
        """The split with the conditions and traits of each pair."""
        return self.split.join(self.stored_regions, "region_id").join(self.breeds, "breed_id")

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.split_pairs.where(~F.col("in_test"))

    @cached_property
    def encoding(self) -> features.Encoding:
        """Scaling statistics and levels fitted on training pairs, stored as JSON text."""
        path = self.work_dir("encoding")
        try:
            return features.Encoding.from_json(self.spark.read.text(path).first()[0])
        except AnalysisException:
            enc = features.fit_encoding(self.train_rows)
            self.spark.createDataFrame([(enc.to_json(),)], "value string") \
                .coalesce(1).write.mode("overwrite").text(path)
            return enc

    def encoded(self, pairs: DataFrame, encoding: features.Encoding) -> DataFrame:
        """``pairs`` (keys and other columns) with the vector of their conditions and traits as ``features``."""
        sites, breeds = (encoding.with_parts(side) for side in (self.stored_regions, self.breeds))
        # Spark takes an array for much smaller than it is, so without the hint it sends all regions to every task.
        joined = (pairs.join(sites.select("region_id", *features.part_columns(sites)).hint("merge"), "region_id")
                  .join(breeds.select("breed_id", *features.part_columns(breeds)), "breed_id"))
        return encoding.encode(joined).select(*pairs.columns, "features")

    @cached_property
    def matrix(self) -> DataFrame:
        """Every eligible pair's feature vector with its flag and label."""
        return self.encoded(self.split.select("region_id", "breed_id", "in_test", "suitability_label"), self.encoding)

    @cached_property
    def standin_scored(self) -> DataFrame:
        """Labelled pairs with reproducible placeholder probabilities."""
        return evaluation.standin_probabilities(
            self.labelled.select("region_id", "breed_id", "breed_name", "suitability_label"))

    @cached_property
    def zone_features(self) -> DataFrame:
        return zoning.zone_features(self.joined)

    @cached_property
    def zones(self) -> DataFrame:
        """Climate zone of every complete region, stored."""
        return self.stored("zones", lambda: zoning.climate_zones(self.joined))

    # The model ----------------------------------------------------------------

    oversample: bool = True
    boost_params: boosting.BoostParams = boosting.BoostParams()

    @cached_property
    def balanced(self) -> DataFrame:
        """Training vectors plus SMOTE rows (when ``oversample``), stored."""
        train = self.split.where(~F.col("in_test")).select("region_id", "breed_id", "suitability_label")
        name = "balanced" if self.oversample else "unbalanced"
        return self.stored(name, lambda: oversampling.smote_balance(
            train, enabled=self.oversample, encode=lambda rows: self.encoded(rows, self.encoding)))

    def fit(self, balanced: DataFrame, n_rows: int | None = None) -> boosting.BoostedModel:
        """A model of ``balanced`` rows with the workspace's parameters; ``n_rows`` is their number, if known."""
        rows = balanced.select(
            F.xxhash64("source", "region_id", "breed_id", "suitability_label", "features").alias("row_key"),
            F.col("suitability_label").alias("label"), "features")
        return boosting.fit(rows, self.boost_params, n_rows)

    def predicted_unseen(self, train: DataFrame, test: DataFrame) -> DataFrame:
        """``test`` pairs with the predicted class of an encoding and a model made anew from the ``train`` pairs alone."""
        encoding = features.fit_encoding(train.join(self.stored_regions, "region_id").join(self.breeds, "breed_id"))
        model = self.fit(oversampling.smote_balance(train, enabled=self.oversample, encode=lambda rows: self.encoded(rows, encoding)))
        return recommend.score(self.encoded(test, encoding), encoding, model, features="features")

    def model_dir(self) -> str:
        """Where the model is stored: apart for every choice of parameters."""
        choice = json.dumps([self.oversample, asdict(self.boost_params)])
        return self.work_dir("models", hashlib.sha1(choice.encode()).hexdigest()[:16])

    @cached_property
    def model(self) -> boosting.BoostedModel:
        """The boosted model, read from the work folder or trained and stored there."""
        trees, curve = f"{self.model_dir()}/trees", f"{self.model_dir()}/loss_curve"
        if not input_files(self.spark, f"{curve}/_SUCCESS"):
            model = self.fit(self.balanced, self.balanced.count())
            model.to_frame(self.spark).coalesce(1).write.mode("overwrite").parquet(trees)
            self.spark.createDataFrame(list(enumerate(model.loss_curve, start=1)), "round int, train_logloss double") \
                .coalesce(1).write.mode("overwrite").parquet(curve)
            return model
        model = boosting.BoostedModel.from_frame(self.spark.read.parquet(trees))
        model.loss_curve = [r[1] for r in self.spark.read.parquet(curve).orderBy("round").collect()]
        return model
