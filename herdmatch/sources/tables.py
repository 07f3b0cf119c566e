"""Declared schemas and readers for the five input tables.

Tables are Parquet and read with a declared schema, never an inferred one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

BREED_SCHEMA = T.StructType([
    T.StructField("breed_id", T.LongType(), False),
    T.StructField("breed_name", T.StringType(), False),
    T.StructField("heat_tolerance", T.StringType()),
    T.StructField("cold_tolerance", T.StringType()),
    T.StructField("milk_yield", T.DoubleType()),
    T.StructField("meat_yield", T.DoubleType()),
    T.StructField("disease_resistance", T.StringType()),
    T.StructField("feed_requirement", T.StringType()),
])

SITE_SCHEMA = T.StructType([
    T.StructField("region_id", T.LongType(), False),
    T.StructField("soil_type", T.StringType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("vegetation_index", T.DoubleType()),
    T.StructField("disease_risk", T.StringType()),
    T.StructField("water_availability", T.StringType()),
    T.StructField("updated_at", _TS, False),
])

CLIMATE_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType(), False),
    T.StructField("region_id", T.LongType(), False),
    T.StructField("recorded_at", _TS, False),
    T.StructField("loaded_at", _TS, False),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("rainfall", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("season_trend", T.StringType()),
])

SCENARIO_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("submitted_at", _TS, False),
    T.StructField("received_at", _TS, False),
    *[T.StructField(c, T.StringType()) for c in (
        "temperature", "humidity", "rainfall", "wind_speed", "altitude",
        "vegetation_index", "water_availability", "disease_risk",
        "region_type", "soil_type", "season_trend")],
])

LOOKUP_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType(), False),
    T.StructField("region_id", T.LongType(), False),
    T.StructField("requested_at", _TS, False),
    T.StructField("top_n", T.IntegerType()),
])

SCHEMAS = {
    "breed_traits": BREED_SCHEMA,
    "region_sites": SITE_SCHEMA,
    "region_climate": CLIMATE_SCHEMA,
    "scenario_requests": SCENARIO_SCHEMA,
    "region_lookups": LOOKUP_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of every file at ``path``, in whatever store Spark reads it from."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(root):
        return []
    found, files = [], store.listFiles(root, True)
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class Tables:
    """Lazily read inputs of one data folder; each table is read at most once."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def breeds(self) -> DataFrame:
        return self.get("breed_traits")

    @property
    def sites(self) -> DataFrame:
        return self.get("region_sites")

    @property
    def climate(self) -> DataFrame:
        return self.get("region_climate")

    @property
    def scenarios(self) -> DataFrame:
        return self.get("scenario_requests")

    @property
    def lookups(self) -> DataFrame:
        return self.get("region_lookups")
