"""Relational jobs agree with their reference SQL on clean and dirty data."""

import os

import pytest

from herdmatch.plans import jobs, jobs_sql
from tests.oracle import assert_same, duck

CASES = [
    (jobs.current_climate_table, jobs_sql.CURRENT_CLIMATE_SQL),
    (jobs.current_site_table, jobs_sql.CURRENT_SITES_SQL),
    (jobs.joined_regions, jobs_sql.SITE_JOIN_SQL),
    (jobs.regions_in_one_input, jobs_sql.MISSING_REGIONS_SQL),
    (jobs.region_breed_grid, jobs_sql.CANDIDATE_GRID_SQL),
    (jobs.pair_rule_points, jobs_sql.RULE_POINTS_SQL),
    (jobs.pair_labels, jobs_sql.SUITABILITY_LABELS_SQL),
    (jobs.label_totals, jobs_sql.LABEL_DISTRIBUTION_SQL),
    (jobs.labels_per_region, jobs_sql.REGION_LABEL_COUNTS_SQL),
    (jobs.labels_per_breed, jobs_sql.BREED_LABEL_COUNTS_SQL),
    (jobs.site_condition_coverage, jobs_sql.CONDITION_COVERAGE_SQL),
    (jobs.breed_trait_coverage, jobs_sql.TRAIT_COVERAGE_SQL),
    (jobs.top_breeds_by_rule, jobs_sql.RULE_RECOMMENDATIONS_SQL),
    (jobs.example_regions, jobs_sql.FIRST_REGIONS_SQL),
    (jobs.input_table_shapes, jobs_sql.TABLE_SHAPES_SQL),
    (jobs.repeated_region_keys, jobs_sql.DUPLICATE_REGION_KEYS_SQL),
    (jobs.lookup_region_conditions, jobs_sql.LOOKUP_CONDITIONS_SQL),
    (jobs.rejected_region_lookups, jobs_sql.UNKNOWN_REGION_LOOKUPS_SQL),
    (jobs.climate_checks, jobs_sql.CLIMATE_READING_CHECKS_SQL),
    (jobs.site_record_checks, jobs_sql.SITE_CHECKS_SQL),
    (jobs.breed_catalogue, jobs_sql.BREED_CATALOGUE_CLEAN_SQL),
    (jobs.stored_spellings, jobs_sql.CATEGORY_SPELLINGS_SQL),
    (jobs.typed_number_checks, jobs_sql.SCENARIO_NUMBER_CHECKS_SQL),
    (jobs.typed_choice_checks, jobs_sql.SCENARIO_CHOICE_CHECKS_SQL),
    (jobs.clean_scenarios, jobs_sql.SCENARIO_VALIDATION_SQL),
    (jobs.scenario_rejections, jobs_sql.REJECTION_REASON_COUNTS_SQL),
    (jobs.standardised_measures, jobs_sql.ZONE_FEATURES_SQL),
    (jobs.changed_labels, jobs_sql.LABEL_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
