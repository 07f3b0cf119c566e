"""The encoding on small rows made here."""

from pyspark.sql import functions as F

from herdmatch.operators.features import Encoding, category_level_table, fit_encoding
from herdmatch.operators.rules import labels_by_kind, site_kind, with_labels

ROWS = "region_id long, heat double, soil string, yield double, trait string"


def test_parts_encoded_apart_give_the_same_vector(spark):
    encoding = Encoding([("heat", 10.0, 2.0), ("yield", 1.0, 0.0)], [("soil", ["clay", "sand"]), ("trait", ["high"]), ])
    rows = spark.createDataFrame([(1, 12.0, " Sand", 5.0, "HIGH"), (2, 8.0, None, 5.0, ""), (3, None, "peat", None, "low")], ROWS)
    whole = encoding.encode(rows)
    assert whole.columns == [*rows.columns, "features"]
    expected = {1: [1.0, 0.0, 0.0, 1.0, 1.0], 2: [-1.0, 0.0, 0.0, 0.0, 0.0], 3: [None, None, 0.0, 0.0, 0.0]}
    assert {r.region_id: r.features for r in whole.collect()} == expected
    sides = encoding.with_parts(rows.select("region_id", "heat", "soil")).join(
        encoding.with_parts(rows.select("region_id", "yield", "trait")), "region_id")
    assert {r.region_id: r.features for r in encoding.encode(sides).collect()} == expected


def test_fifty_thousand_levels_fit_and_encode(spark):
    rows = spark.range(50_000).select(
        F.col("id").alias("region_id"), F.col("id").cast("double").alias("heat"), F.format_string("Soil %05d ", "id").alias("soil"))
    encoding = fit_encoding(rows, ["heat"], ["soil"])
    assert encoding.width == 50_001 and encoding.levels[0][1][49_999] == "soil 49999"
    found = encoding.encode(rows.where("region_id % 10000 = 7"), "v").select(
        "region_id", F.array_position("v", 1.0).alias("at"), F.size("v").alias("n")).collect()
    assert len(found) == 5 and all(r.n == 50_001 and r.at == r.region_id + 2 for r in found)


def test_levels_are_gathered_from_distinct_combinations(spark):
    rows = spark.createDataFrame([(" Red", "High")] * 3 + [("red", "low"), ("", None)], "soil_type string, heat_tolerance string")
    table = category_level_table(rows, ["soil_type", "heat_tolerance"])
    assert sorted(tuple(r) for r in table.collect()) == [("heat_tolerance", "high"), ("heat_tolerance", "low"), ("soil_type", "red")]
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.rindex("Generate")  # pairs are reduced before they are listed by feature


def test_labels_by_kind_of_site_are_those_of_each_pair(spark):
    def every(**values):
        found = spark.range(1)
        for name, (kind, options) in values.items():
            found = found.withColumn(name, F.explode(F.array(*[F.lit(v).cast(kind) for v in options])))
        return found.drop("id")

    levels = ("string", ["HIGH", "medium", "Low", " low", None])
    sites = every(temperature=("double", [35.0, 34.9, 15.0, None]), humidity=("double", [75.0, 74.9, None]),
                  rainfall=("double", [1500.0, 2.0, None]), water_availability=levels, disease_risk=levels)
    breeds = every(heat_tolerance=levels, cold_tolerance=levels, disease_resistance=levels, feed_requirement=levels)
    pairs = with_labels(sites.withColumn("kind", site_kind()).crossJoin(breeds.withColumn("labels", labels_by_kind())))
    wrong = F.count_if(~F.col("labels")[F.col("kind")].eqNullSafe(F.col("suitability_label")))
    assert tuple(pairs.agg(F.count("*"), wrong).first()) == (900 * 625, 0)
