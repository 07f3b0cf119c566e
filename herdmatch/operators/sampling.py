"""Exact, reproducible sampling: the stratified 70/30 split and hash ranks.

Rows are ordered by the md5 of a seeded key text. Instead of one window per
label (which would put a whole label in one task), rows are counted per
``(label, hash prefix)`` bucket, running totals are taken over that small
table, and only rows in the one bucket where a label's quota ends are ranked
individually. The result is exact and independent of partitioning.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NUMERIC_FEATURES = ["temperature", "humidity", "rainfall", "wind_speed", "altitude",
                    "vegetation_index", "milk_yield", "meat_yield"]


def seeded_hash(seed: int, *cols: str) -> Column:
    """Lower-case hex md5 of ``'<seed>:<col1>:<col2>...'``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def hash_int(hex_hash: Column) -> Column:
    """Integer value of the first 8 hex digits of an md5 string."""
    return F.conv(F.substring(hex_hash, 1, 8), 16, 10).cast("bigint")


def is_eligible(numeric: list[str] = NUMERIC_FEATURES) -> Column:
    """All model numerics present (NaN must already be null)."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & F.col(c).isNotNull()
    return cond


def largest_remainder_quotas(counts: dict[int, int], share: float) -> dict[int, int]:
    """Split ``ceil(share * n)`` test rows among classes by largest remainder.

    Each class first gets ``floor(t * n_c / n)``; the rest go one each to the
    largest remainders, the smaller class first on ties. Integer arithmetic.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(Fraction(str(share)) * n)
    base = {c: t * k // n for c, k in counts.items()}
    rest = t - sum(base.values())
    order = sorted(counts, key=lambda c: (-(t * counts[c] % n), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def _bucketed(df: DataFrame, part: str, order_hash: str, prefix_len: int) -> tuple[DataFrame, DataFrame]:
    keyed = df if "_bucket" in df.columns else df.withColumn("_bucket", F.substring(F.col(order_hash), 1, prefix_len))
    counts = keyed.groupBy(part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return keyed, cum


def first_k_per_class(df: DataFrame, part: str, order_hash: str, ties: list[str],
                      quotas: dict[int, int], flag: str, prefix_len: int = 4) -> DataFrame:
    """Flag the first ``quotas[c]`` rows of each class ``c`` in hash order.

    Rows are ordered by ``order_hash`` then ``ties``. One row a class, its first
    bucket that is not taken whole, reaches the driver (a small job); only rows
    of that bucket are ranked with a window. ``df`` may have the hash's first
    ``prefix_len`` digits, or their value, as ``_bucket``; other rows then need no hash.
    """
    keyed, cum = _bucketed(df, part, order_hash, prefix_len)
    qmap = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    quota = F.coalesce(F.try_element_at(qmap, F.col(part)), F.lit(0)).cast("long")
    first_open = F.min(F.when(F.col("_before") + F.col("_n") > quota, F.struct("_bucket", (quota - F.col("_before")).alias("left"))))
    ends = cum.groupBy(part).agg(first_open.alias("_end")).select(part, F.col("_end._bucket").alias("_edge"), F.col("_end.left").alias("_left"))
    marked = keyed.join(F.broadcast(df.sparkSession.createDataFrame(ends.collect(), ends.schema)), part)
    at_edge = F.col("_bucket").eqNullSafe(F.col("_edge"))
    settled = marked.where(~at_edge).withColumn(flag, F.coalesce(F.col("_bucket") < F.col("_edge"), F.lit(True)))
    w = Window.partitionBy(part).orderBy(order_hash, *ties)
    ranked = marked.where(at_edge).withColumn(flag, F.row_number().over(w) <= F.col("_left"))
    return settled.unionByName(ranked).drop("_bucket", "_edge", "_left")


def exact_hash_rank(df: DataFrame, part: str, order_hash: str, ties: list[str],
                    rank_col: str = "hash_rank", prefix_len: int = 4) -> DataFrame:
    """0-based rank of each row within its class in ``(order_hash, *ties)`` order.

    Rows are ranked inside their hash-prefix bucket and offset by the number
    of rows in earlier buckets, so no class is ever gathered in one task.
    """
    keyed, cum = _bucketed(df, part, order_hash, prefix_len)
    w = Window.partitionBy(part, "_bucket").orderBy(order_hash, *ties)
    return (keyed.join(F.broadcast(cum), [part, "_bucket"])
            .withColumn(rank_col, F.col("_before") + F.row_number().over(w) - 1)
            .drop("_bucket", "_n", "_before"))


def split_bucket(seed: int = 42, prefix_len: int = 4) -> Column:
    """The ``_bucket`` of a pair in :func:`stratified_split` as a number, for pairs that are kept and read several times."""
    return F.conv(F.substring(seeded_hash(seed, "region_id", "breed_id"), 1, prefix_len), 16, 10).cast("int").alias("_bucket")


def stratified_split(labelled: DataFrame, test_share: float = 0.3, seed: int = 42,
                     label: str = "suitability_label",
                     numeric: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Eligible labelled pairs with ``in_test``: an exact per-label share in md5 order.

    Eligible pairs have every numeric feature present. With ``n`` eligible
    pairs the test set has ``ceil(test_share * n)`` pairs, shared among labels
    by largest remainder; within a label the test pairs come first in order
    of ``md5('<seed>:<region_id>:<breed_id>')``, then region_id, breed_id.
    Runs small counting jobs to fix the quotas and where they end.
    """
    eligible = labelled.where(is_eligible(numeric)).withColumn(
        "_h", seeded_hash(seed, "region_id", "breed_id"))
    counts = {r[label]: r["n"] for r in
              eligible.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = largest_remainder_quotas(counts, test_share)
    out = first_k_per_class(eligible, label, "_h", ["region_id", "breed_id"], quotas, "in_test")
    return out.drop("_h")


def split_summary(labelled: DataFrame, split: DataFrame,
                  label: str = "suitability_label") -> DataFrame:
    """Per label: labelled pairs, pairs left out for missing numbers, test and train pairs.

    ``split`` holds all eligible pairs of ``labelled``, so only the others are labelled again.
    """
    left_out = labelled.where(~is_eligible()).groupBy(label).agg(F.count(F.lit(1)).alias("n_left_out"))
    parts = split.groupBy(label).agg(F.count(F.when(F.col("in_test"), 1)).alias("n_test"),
                                     F.count(F.when(~F.col("in_test"), 1)).alias("n_train"))
    out = left_out.join(parts, label, "full").fillna(0, ["n_left_out", "n_test", "n_train"])
    return out.select(label, (F.col("n_left_out") + F.col("n_test") + F.col("n_train")).alias("n_labelled"),
                      "n_left_out", "n_test", "n_train")
