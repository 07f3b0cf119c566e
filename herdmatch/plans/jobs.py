"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per input table (``breed_traits``,
``region_sites``, ``region_climate``, ``scenario_requests``,
``region_lookups``). Jobs only plan; the caller decides whether to collect,
show or write the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdmatch.operators import analogues, arrivals, audit, candidates, drift, history, repair, rules, snapshots, validation, yearly, zoning
from herdmatch.operators.recommend import complete_regions
from herdmatch.plans.workspace import Workspace
from herdmatch.sources.exports import read_export
from herdmatch.sources.tables import SCHEMAS, table_path
from herdmatch.streaming import versioned


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.of(spark, data_dir)


# Current tables and the region join ---------------------------------------

def current_climate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored table of each region's latest climate reading (recorded, then loaded, then id).

    Merges the files of readings that earlier calls have not seen.
    """
    return versioned.upsert_files(spark, table_path(data_dir, "region_climate"), SCHEMAS["region_climate"],
                                  _ws(spark, data_dir).stream_dir("current_climate"), "region_id", snapshots.upsert_climate)


def current_site_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored table of each region's site record with the latest ``updated_at``, brought up to date likewise."""
    return versioned.upsert_files(spark, table_path(data_dir, "region_sites"), SCHEMAS["region_sites"],
                                  _ws(spark, data_dir).stream_dir("current_sites"), "region_id", snapshots.upsert_sites)


def joined_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current climate joined to current site attributes per region."""
    return _ws(spark, data_dir).joined


def regions_in_one_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions with readings but no site record, or a site record but no readings."""
    t = _ws(spark, data_dir).tables
    return candidates.missing_regions(t.climate, t.sites)


def region_breed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined region paired with every breed."""
    return _ws(spark, data_dir).grid


def example_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five joined regions by key; position 1 is the example region."""
    return candidates.first_regions(_ws(spark, data_dir).joined)


def repeated_region_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions whose key repeats in raw climate or site rows."""
    t = _ws(spark, data_dir).tables
    return candidates.duplicate_region_keys(t.climate, t.sites)


def lookup_region_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current conditions of the region each distinct lookup names."""
    ws = _ws(spark, data_dir)
    return candidates.lookup_conditions(ws.tables.lookups, ws.stored_regions)


def rejected_region_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups for regions outside the join, with the missing input named."""
    ws = _ws(spark, data_dir)
    return candidates.unknown_region_lookups(ws.tables.lookups, ws.presence)


# The points rule -------------------------------------------------------------

def pair_rule_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four rule point parts and their total for every pair."""
    return rules.rule_points(_ws(spark, data_dir).grid)


def pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suitability label and name for every pair, stored as a table."""
    ws = _ws(spark, data_dir)
    return ws.stored("labels", lambda: ws.labelled.select("region_id", "breed_id", "suitability_label", "label_name"))


def labels_from_csv(spark: SparkSession, climate: str, sites: str, breeds: str) -> DataFrame:
    """Every pair with its conditions, traits and label, straight from CSV exports at the three paths."""
    joined = candidates.site_join(read_export(spark, climate, "region_climate"),
                                  read_export(spark, sites, "region_sites"))
    grid = candidates.candidate_grid(joined, read_export(spark, breeds, "breed_traits"))
    return rules.with_labels(grid).select(*candidates.GRID_COLUMNS, "suitability_label")


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per suitability label."""
    return rules.label_distribution(_ws(spark, data_dir).labelled)


def labels_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds per label, best total and breeds at best, for every joined region."""
    return rules.region_label_counts(_ws(spark, data_dir).labelled)


def labels_per_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined regions per label and best-fit share, for every breed."""
    ws = _ws(spark, data_dir)
    return rules.breed_label_counts(ws.labelled, ws.tables.breeds)


def site_condition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined regions per combination of rule-relevant site conditions."""
    return rules.condition_coverage(_ws(spark, data_dir).joined)


def breed_trait_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds per combination of rule-relevant trait levels."""
    return rules.trait_coverage(_ws(spark, data_dir).tables.breeds)


def top_breeds_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five breeds with most rule points per joined region, stored as a table."""
    ws = _ws(spark, data_dir)
    return ws.stored("rule_recommendations", lambda: rules.rule_recommendations(ws.labelled, 5))


# Input checks ------------------------------------------------------------------

def input_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of each input table."""
    t = _ws(spark, data_dir).tables
    return validation.table_shapes({name: t.get(name) for name in SCHEMAS})


# Each of these writes valid and failing records, whole and with their reasons, to the partitions ``valid=true`` and
# ``valid=false`` of one table.

def _checked_breeds(ws: Workspace) -> DataFrame:
    return ws.stored_answers("checked_breeds", lambda: validation.clean_breed_catalogue(ws.tables.breeds).withColumn(
        "valid", F.size("bad_traits") == 0), by="valid")


def _checked_readings(ws: Workspace) -> DataFrame:
    return ws.stored_answers("checked_readings", lambda: validation.climate_reading_checks(ws.tables.climate), by="valid")


def _checked_sites(ws: Workspace) -> DataFrame:
    return ws.stored_answers("checked_sites", lambda: validation.site_checks(ws.tables.sites), by="valid")


def _checked_scenarios(ws: Workspace) -> DataFrame:
    return ws.stored_answers("checked_scenarios", lambda: validation.scenario_validation(ws.tables.scenarios), by="valid")


def breed_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breed catalogue with normalised traits and the list of bad traits."""
    return _checked_breeds(_ws(spark, data_dir)).drop("valid")


def climate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct climate reading checked, with reasons for failures."""
    return _checked_readings(_ws(spark, data_dir)).select("reading_id", "region_id", "valid", "reasons")


def site_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct site record checked, with reasons for failures."""
    return _checked_sites(_ws(spark, data_dir)).select("region_id", "updated_at", "valid", "reasons")


def quarantined(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Whole records of input ``table`` that fail its checks, with their reasons."""
    checked = {"breed_traits": _checked_breeds, "region_climate": _checked_readings, "region_sites": _checked_sites,
               "scenario_requests": _checked_scenarios}[table]
    return checked(_ws(spark, data_dir)).where(~F.col("valid"))


def stored_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored spelling of each category column with its normalised value."""
    t = _ws(spark, data_dir).tables
    return validation.category_spellings({name: t.get(name) for name in validation.CATEGORY_COLUMNS})


def typed_number_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and range-check the six typed numbers of each what-if request."""
    return validation.scenario_number_checks(_ws(spark, data_dir).tables.scenarios)


def typed_choice_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and check the five typed choices of each what-if request."""
    return validation.scenario_choice_checks(_ws(spark, data_dir).tables.scenarios)


def clean_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated what-if requests with reasons and clean values."""
    return _checked_scenarios(_ws(spark, data_dir))


def scenario_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected what-if requests per field and reason, with their share."""
    return validation.rejection_reason_counts(_ws(spark, data_dir).tables.scenarios)


# Climate zones ------------------------------------------------------------------

def standardised_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six standardised climate and site measures of every complete region."""
    return _ws(spark, data_dir).zone_features


def region_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate zone number and name of every complete region (stored)."""
    return _ws(spark, data_dir).zones


def regions_without_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined regions with a missing measure, which get no zone."""
    return zoning.unzoned_regions(_ws(spark, data_dir).joined)


def zone_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, centroid and mean measures of each climate zone."""
    ws = _ws(spark, data_dir)
    return zoning.zone_centroids(ws.zones, ws.zone_features, ws.joined)


def zone_best_fit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions per zone where each breed is Best fit under the rule."""
    ws = _ws(spark, data_dir)
    return zoning.zone_breed_fit(ws.zones, ws.labelled)


# Label history --------------------------------------------------------------------

def changed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose label differs between the region's previous and current reading."""
    ws = _ws(spark, data_dir)
    return history.label_changes(ws.tables.climate, ws.sites_now, ws.tables.breeds)


def fit_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and breed, the regions where that year's climate makes the breed Best fit."""
    ws = _ws(spark, data_dir)
    return yearly.breed_fit_by_year(ws.tables.climate, ws.sites_now, ws.tables.breeds)


def breeds_for_coming_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five breeds for every region under its climate in five years, stored as a table."""
    ws = _ws(spark, data_dir)
    return ws.stored("outlook_recommendations", lambda: yearly.outlook_recommendations(ws.tables.climate, ws.joined, ws.tables.breeds))


def last_good_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's conditions with bad values replaced by its last good ones, stored as a table."""
    ws = _ws(spark, data_dir)
    return ws.stored("repaired_conditions", lambda: repair.repaired_conditions(ws.tables.climate, ws.tables.sites))


def past_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every past lookup, the breed favoured by the data known then and its label then and now."""
    ws = _ws(spark, data_dir)
    t = ws.tables
    return audit.past_advice(t.lookups, t.climate, t.sites, t.breeds, ws.stored_regions)


def overtaken_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived after newer ones of their region, with the number of those."""
    return arrivals.late_readings(_ws(spark, data_dir).tables.climate)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late climate readings of every region and their delay."""
    return arrivals.late_readings_by_region(_ws(spark, data_dir).tables.climate)


def scenario_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and measure, how far valid what-if requests are from the stored regions."""
    ws = _ws(spark, data_dir)
    sent = ws.tables.scenarios.groupBy("request_id").agg(F.min("submitted_at").alias("submitted_at"))
    valid = validation.scenario_validation(ws.tables.scenarios).where("valid")
    return drift.monthly_drift(valid.join(sent, "request_id"), complete_regions(ws.joined))


def similar_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stored regions with the conditions most like those of each valid what-if request, stored as a table."""
    ws = _ws(spark, data_dir)
    return ws.stored_answers("similar_regions", lambda: analogues.nearest_regions(_checked_scenarios(ws), ws.stored_regions))
