"""Current conditions with missing or impossible values replaced by the region's last good ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdmatch.functions.text import normalise
from herdmatch.operators.candidates import CONDITION_COLUMNS
from herdmatch.operators.snapshots import CLIMATE_ORDER
from herdmatch.operators.validation import climate_reasons, site_reasons


def _last_good(rows: DataFrame, reasons: dict[str, Column], order: list[str]) -> DataFrame:
    """Per region and column, the latest good value and whether it is older than the region's latest row."""
    age = F.struct(*order)
    texts = {name for name, kind in rows.dtypes if kind == "string"}
    good = {c: F.struct(age.alias("age"), (normalise(F.col(c)) if c in texts else F.col(c)).alias("value")) for c in reasons}
    found = rows.groupBy("region_id").agg(
        F.max(age).alias("_now"), *[F.max(F.when(reason.isNull(), good[c])).alias(c) for c, reason in reasons.items()])
    return found.select("region_id", *[F.struct(F.col(c)["value"].alias("value"), (F.col(c)["age"] < F.col("_now")).alias("older")).alias(c)
                                       for c in reasons])


def repaired_conditions(readings: DataFrame, site_rows: DataFrame) -> DataFrame:
    """The joined regions' conditions, each the latest value that passes its check; zoning and scoring take them as they are.

    ``repaired`` lists the columns whose value is older than the region's current reading or site record, ``missing``
    those without any good value, which stay null. Text is normalised.
    """
    both = _last_good(readings, climate_reasons(), CLIMATE_ORDER).join(
        _last_good(site_rows, site_reasons(), ["updated_at"]), "region_id")

    def listed(condition) -> Column:
        return F.array_compact(F.array(*[F.when(condition(F.col(c)), F.lit(c)) for c in CONDITION_COLUMNS]))

    return both.select("region_id", *[F.col(c)["value"].alias(c) for c in CONDITION_COLUMNS],
                       listed(lambda c: c["older"]).alias("repaired"), listed(lambda c: c["value"].isNull()).alias("missing"))
