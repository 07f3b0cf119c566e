"""CSV exports of climate, site and breed data, one current row per region or breed.

Exports carry no reading ids or times. They can be labelled as they are, or imported as input tables, after
which every job (training and recommendations too) runs on them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdmatch.sources.tables import SCHEMAS, table_path

# Columns that only stored tables have; an import fills them.
STORED_ONLY = {"reading_id", "recorded_at", "loaded_at", "updated_at"}


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The CSV export of ``table`` at ``path``, typed, with columns found by header name.

    Empty fields are null; all other text stays as it is, line breaks and outer white space included. A missing
    column or a malformed number is an error. A file is read by one task, so large exports should be several files.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
           .csv(path))
    return raw.select(*[F.col(c.name).cast(c.dataType).alias(c.name)
                        for c in SCHEMAS[table].fields if c.name not in STORED_ONLY])


def import_exports(spark: SparkSession, climate: str, sites: str, breeds: str, data_dir: str,
                   as_of: datetime) -> None:
    """Writes three exports as new input tables below ``data_dir``, as read and updated at ``as_of``."""
    time = F.lit(as_of)
    readings = read_export(spark, climate, "region_climate").withColumns(
        {"reading_id": F.col("region_id"), "recorded_at": time, "loaded_at": time})
    records = read_export(spark, sites, "region_sites").withColumn("updated_at", time)
    for name, rows in (("region_climate", readings), ("region_sites", records),
                       ("breed_traits", read_export(spark, breeds, "breed_traits"))):
        rows.select(*SCHEMAS[name].names).write.parquet(table_path(data_dir, name))
