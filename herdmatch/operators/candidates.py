"""Joining climate to sites and pairing every joined region with every breed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from herdmatch.functions.text import nan_to_null

SITE_JOIN_COLUMNS = [
    "region_id", "temperature", "humidity", "rainfall", "wind_speed", "season_trend",
    "soil_type", "altitude", "vegetation_index", "disease_risk", "water_availability",
]
CONDITION_COLUMNS = SITE_JOIN_COLUMNS[1:]
BREED_COLUMNS = [
    "breed_id", "breed_name", "heat_tolerance", "cold_tolerance", "milk_yield",
    "meat_yield", "disease_resistance", "feed_requirement",
]
GRID_COLUMNS = SITE_JOIN_COLUMNS + BREED_COLUMNS
ZONE_MEASURES = ["temperature", "humidity", "rainfall", "wind_speed", "altitude",
                 "vegetation_index"]

# Largest breed catalogue that is shipped to every task instead of shuffled.
# The catalogue is a dimension table; the check below keeps the promise.
MAX_BROADCAST_BREEDS = 100_000


def site_join(climate_now: DataFrame, sites_now: DataFrame) -> DataFrame:
    """Inner join of current climate and current site rows on ``region_id``.

    Both inputs come out of aggregations keyed by ``region_id``, so Spark
    joins them without another shuffle.
    """
    sites = sites_now.select(*["region_id", "soil_type", "altitude", "vegetation_index",
                               "disease_risk", "water_availability"])
    climate = climate_now.select("region_id", "temperature", "humidity", "rainfall",
                                 "wind_speed", "season_trend")
    return climate.join(sites, "region_id", "inner").select(*SITE_JOIN_COLUMNS)


def clean_breeds(breeds: DataFrame) -> DataFrame:
    """Breed rows in catalogue column order with NaN yields as null."""
    return breeds.select(
        "breed_id", "breed_name", "heat_tolerance", "cold_tolerance",
        nan_to_null(F.col("milk_yield")).alias("milk_yield"),
        nan_to_null(F.col("meat_yield")).alias("meat_yield"),
        "disease_resistance", "feed_requirement")


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def pair_with_breeds(left: DataFrame, breeds: DataFrame,
                     max_broadcast_rows: int = MAX_BROADCAST_BREEDS,
                     buckets: int | None = None) -> DataFrame:
    """Every row of ``left`` paired with every breed.

    The pairing is the product by definition. A catalogue of checked size is
    broadcast. The left side is dealt out by its first column before, because it
    is small until it is paired and would otherwise share one task. A catalogue beyond the limit is split into hash buckets and
    each left row is repeated once per bucket, turning the product into an
    equi-join that Spark can shuffle and spill.
    """
    if fits_broadcast(breeds, max_broadcast_rows):
        tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return left.repartition(tasks, left.columns[0]).join(F.broadcast(breeds), how="cross")
    spark = left.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    b = breeds.withColumn("_bucket", F.pmod(F.xxhash64("breed_id"), F.lit(n)))
    lft = left.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>")))
    return lft.join(b, "_bucket").drop("_bucket")


def candidate_grid(joined: DataFrame, breeds: DataFrame) -> DataFrame:
    """All (region, breed) pairs with the eleven site columns then the eight breed columns."""
    return pair_with_breeds(joined, clean_breeds(breeds)).select(*GRID_COLUMNS)


def region_presence(climate_rows: DataFrame, site_rows: DataFrame) -> DataFrame:
    """One row per region seen anywhere: ``has_climate`` and ``has_site`` flags.

    A union and one aggregation; partial aggregation collapses heavily
    monitored regions before the shuffle.
    """
    tagged = (climate_rows.select("region_id", F.lit(1).alias("c"), F.lit(0).alias("s"))
              .unionByName(site_rows.select("region_id", F.lit(0).alias("c"), F.lit(1).alias("s"))))
    return tagged.groupBy("region_id").agg(
        (F.max("c") == 1).alias("has_climate"), (F.max("s") == 1).alias("has_site"))


def missing_regions(climate_rows: DataFrame, site_rows: DataFrame) -> DataFrame:
    """Regions present in exactly one input, with ``present_in`` 'climate' or 'site'."""
    presence = region_presence(climate_rows, site_rows)
    return (presence.where(F.col("has_climate") != F.col("has_site"))
            .select("region_id",
                    F.when(F.col("has_climate"), F.lit("climate")).otherwise(F.lit("site"))
                    .alias("present_in")))


def first_regions(joined: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` joined regions with the smallest keys and their 1-based position.

    ``orderBy().limit()`` becomes a top-k per task plus a merge of at most
    ``n`` rows per task; the window then numbers those ``n`` rows only.
    """
    top = joined.orderBy("region_id").limit(n)
    position = F.row_number().over(Window.orderBy("region_id")).cast("int")
    return top.select(position.alias("position"), *SITE_JOIN_COLUMNS)


def duplicate_region_keys(climate_rows: DataFrame, site_rows: DataFrame) -> DataFrame:
    """Regions whose key repeats in a raw table, with row, version and copy counts.

    Versions are counted in two aggregations (per version, then per region)
    so no region's rows are ever gathered in one place.
    """
    def per_table(rows: DataFrame, version_col: str, name: str) -> DataFrame:
        versions = rows.groupBy("region_id", version_col).agg(F.count(F.lit(1)).alias("n"))
        return (versions.groupBy("region_id")
                .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
                .where(F.col("n_rows") > 1)
                .select(F.lit(name).alias("table_name"), "region_id", "n_rows", "n_versions",
                        (F.col("n_rows") - F.col("n_versions")).alias("n_copies")))

    return (per_table(climate_rows, "reading_id", "region_climate")
            .unionByName(per_table(site_rows, "updated_at", "region_sites")))


def distinct_lookups(lookups: DataFrame) -> DataFrame:
    """Lookup requests with repeated rows (same ``lookup_id``) counted once."""
    return lookups.dropDuplicates(["lookup_id"])


def join_by_region(lookups: DataFrame, regions: DataFrame, how: str = "inner", parts: int = 32) -> DataFrame:
    """``lookups`` (lookup_id, region_id) joined to ``regions``; ``how`` is ``inner`` or ``left``.

    Each region's lookups are dealt to at most ``parts`` parts, and its row is repeated once for every part that occurs. A
    region that many ask for is so joined in many tasks, while a seldom one keeps its single row.
    """
    dealt = lookups.withColumn("_part", F.pmod(F.xxhash64("lookup_id"), F.lit(parts)))
    wanted = dealt.groupBy("region_id").agg(F.collect_set("_part").alias("_parts"))
    copies = wanted.join(regions, "region_id", how).withColumn("_part", F.explode("_parts")).drop("_parts")
    return dealt.join(copies, ["region_id", "_part"]).drop("_part")


def lookup_conditions(lookups: DataFrame, joined: DataFrame) -> DataFrame:
    """Current conditions of the stored region each distinct lookup names.

    See :func:`join_by_region` for regions that very many lookups name.
    """
    looked = distinct_lookups(lookups).select("lookup_id", "region_id")
    return join_by_region(looked, joined).select("lookup_id", *SITE_JOIN_COLUMNS)


def unknown_region_lookups(lookups: DataFrame, presence: DataFrame) -> DataFrame:
    """Distinct lookups whose region is not in the join, with the reason.

    ``presence`` is :func:`region_presence` of the raw tables; a region is in
    the join exactly when it has both readings and a site record.
    """
    looked = distinct_lookups(lookups).select("lookup_id", "region_id")
    flagged = join_by_region(looked, presence, "left")
    reason = (F.when(F.col("has_climate").isNull(), F.lit("unknown_region"))
              .when(~F.col("has_site"), F.lit("no_site"))
              .when(~F.col("has_climate"), F.lit("no_climate")))
    return (flagged.select("lookup_id", "region_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
