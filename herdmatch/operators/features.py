"""Feature roles and the model encoding: scaled numerics then one-hot levels.

The encoding is fitted on training pairs only: a mean and population standard
deviation per numeric feature (one aggregation) and the sorted distinct
normalised values of each categorical feature (one small distinct). Both reach
the driver. Encoding takes one expression per feature, however many levels it
has. Regions, scenarios and breeds are encoded before they are paired, so a
pair only joins the finished parts of its vector.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdmatch.functions.text import normalise
from herdmatch.operators.candidates import CONDITION_COLUMNS
from herdmatch.operators.sampling import NUMERIC_FEATURES

CATEGORICAL_FEATURES = ["season_trend", "soil_type", "disease_risk", "water_availability",
                        "heat_tolerance", "cold_tolerance", "disease_resistance",
                        "feed_requirement"]
EXCLUDED_COLUMNS = ["region_id", "breed_id", "breed_name", "suitability_label"]

def infer_roles(schema: T.StructType, excluded: list[str] = EXCLUDED_COLUMNS) -> list[tuple[str, str, int | None]]:
    """``(column, role, ordinal)`` for each column: excluded, numeric or categorical.

    Roles follow the column types; ordinals count features of the same role in
    column order. Helper columns must be dropped before calling this.
    """
    out, counters = [], {"numeric": 0, "categorical": 0}
    for f in schema.fields:
        if f.name in excluded:
            out.append((f.name, "excluded", None))
            continue
        role = "numeric" if isinstance(f.dataType, T.NumericType) else "categorical"
        out.append((f.name, role, counters[role]))
        counters[role] += 1
    return out


def feature_roles(spark: SparkSession, labelled_schema: T.StructType) -> DataFrame:
    """Feature roles as a DataFrame ``(column_name, role, ordinal)``."""
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("role", T.StringType()),
                           T.StructField("ordinal", T.IntegerType())])
    return spark.createDataFrame(infer_roles(labelled_schema), schema)


@dataclass
class Encoding:
    """Fitted scaling statistics and one-hot levels."""

    numeric: list[tuple[str, float, float]]
    levels: list[tuple[str, list[str]]]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(v) for _, v in self.levels)

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "levels": self.levels})

    @classmethod
    def from_json(cls, text: str) -> "Encoding":
        d = json.loads(text)
        return cls([tuple(x) for x in d["numeric"]], [(f, list(v)) for f, v in d["levels"]])

    def feature_names(self) -> list[str]:
        return [n for n, _, _ in self.numeric] + [f"{f}={v}" for f, vs in self.levels for v in vs]

    def places(self) -> dict[str, list[int]]:
        """Places of each feature in the vector: one for a number, one a level for a category."""
        found, start = {}, 0
        for name, width in [(n, 1) for n, _, _ in self.numeric] + [(n, len(levels)) for n, levels in self.levels]:
            found[name] = list(range(start, start + width))
            start += width
        return found

    def repeating(self) -> list[list[int]]:
        """Places whose values recur together: a region's numbers, its categories, and the traits of a breed."""
        numbers, groups = {n for n, _, _ in self.numeric}, ([], [], [])
        for name, places in self.places().items():
            groups[2 if name not in CONDITION_COLUMNS else 0 if name in numbers else 1].extend(places)
        return list(groups)

    def _runs(self, columns: list[str]) -> list[tuple[int, int]]:
        """First and last place, in the order of the vector, of neighbouring features that ``columns`` hold."""
        names = [n for n, _, _ in self.numeric] + [n for n, _ in self.levels]
        runs: list[tuple[int, int]] = []
        for i in (i for i, name in enumerate(names) if name in columns):
            if runs and runs[-1][1] == i - 1:
                runs[-1] = (runs[-1][0], i)
            else:
                runs.append((i, i))
        return runs

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add the parts of the vector that ``df`` has the features for, as ``_part_<first>_<last>``.

        A null number gives a null entry; a null, empty or unknown category gives zeros.
        """
        width = len(self.numeric)
        at = {name: F.coalesce(F.array_position(F.lit(levels), normalise(F.col(name))), F.lit(0)).cast("int") if levels else F.lit(0)
              for name, levels in self.levels if name in df.columns}

        def piece(i: int) -> Column:
            if i < width:
                name, mean, std = self.numeric[i]
                x = F.col(name).cast("double")
                return F.array((x - F.lit(mean)) / F.lit(std) if std != 0 else F.when(x.isNotNull(), F.lit(0.0)))
            name, levels = self.levels[i - width]
            place, zero = F.col(f"_at_{name}"), F.lit(0.0)
            return F.when(place == 0, F.array_repeat(zero, len(levels))).otherwise(F.concat(
                F.array_repeat(zero, place - 1), F.array(F.lit(1.0)), F.array_repeat(zero, F.lit(len(levels)) - place)))

        parts = {f"_part_{a}_{b}": F.concat(*[piece(i) for i in range(a, b + 1)]) for a, b in self._runs(df.columns)}
        return df.withColumns({f"_at_{name}": place for name, place in at.items()}).withColumns(parts).drop(*[f"_at_{n}" for n in at])

    def encode(self, df: DataFrame, out: str = "features") -> DataFrame:
        """``df`` with the feature vector, an ``array<double>``, added as ``out``.

        Parts that :meth:`with_parts` has added before are joined; without any, they are made here.
        """
        if not part_columns(df):
            df = self.with_parts(df)
        parts = part_columns(df)
        return df.withColumn(out, F.concat(*sorted(parts, key=lambda p: int(p.split("_")[2])))).drop(*parts)


def part_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` that hold parts of a feature vector."""
    return [c for c in df.columns if c.startswith("_part_")]


def scaling_stats(train: DataFrame, numeric: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Mean and population standard deviation of each numeric feature (one row each)."""
    aggs = []
    for c in numeric:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    wide = train.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("feature"),
                        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"))
               for i, c in enumerate(numeric)]
    return wide.select(F.inline(F.array(*entries)))


def category_level_table(train: DataFrame, categorical: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct normalised non-empty values per categorical feature ``(feature, level)``."""
    def spellings(columns: list[str]) -> DataFrame:
        # The categories of a region, and those of a breed, recur together in many pairs.
        entries = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in columns]
        return train.select(*columns).distinct().select(F.inline(F.array(*entries)))

    sides = [[c for c in categorical if (c in CONDITION_COLUMNS) == of_region] for of_region in (True, False)]
    # Spellings are gathered first, so that each is normalised once.
    long = reduce(DataFrame.unionByName, [spellings(side) for side in sides if side]).distinct()
    return long.select("feature", normalise(F.col("level")).alias("level")).where("level <> ''").distinct()


def fit_encoding(train: DataFrame, numeric: list[str] = NUMERIC_FEATURES,
                 categorical: list[str] = CATEGORICAL_FEATURES) -> Encoding:
    """Fit scaling statistics and levels on training rows (two small jobs)."""
    stats = {r["feature"]: (r["mean"], r["std"]) for r in scaling_stats(train, numeric).collect()}
    by_feature: dict[str, list[str]] = {c: [] for c in categorical}
    for r in category_level_table(train, categorical).collect():
        by_feature[r["feature"]].append(r["level"])
    # Spark orders strings by UTF-8 bytes, which is code point order.
    levels = [(c, sorted(by_feature[c], key=lambda s: s.encode("utf-8"))) for c in categorical]
    return Encoding([(c, float(stats[c][0] or 0.0), float(stats[c][1] or 0.0)) for c in numeric], levels)


def category_levels(spark: SparkSession, enc: Encoding) -> DataFrame:
    """``(feature, level, position)`` of each one-hot level in the feature vector."""
    rows, pos = [], len(enc.numeric)
    for feature, values in enc.levels:
        for v in values:
            rows.append((feature, v, pos))
            pos += 1
    schema = "feature string, level string, position int"
    return spark.createDataFrame(rows, schema)
