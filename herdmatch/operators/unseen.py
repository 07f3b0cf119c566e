"""How well the model judges breeds for regions that it has never seen."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdmatch.operators.evaluation import confusion_counts, macro_metrics

METRICS = ["accuracy", "macro_precision", "macro_recall", "macro_f1"]


def region_fold(folds: int = 5, seed: int = 42) -> Column:
    """Fold of a region from a seeded hash of its id, the same wherever the row lies."""
    text = F.concat(F.lit(f"{seed}:"), F.col("region_id").cast("string"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % folds).cast("int")


def evaluate_unseen_regions(pairs: DataFrame, learn: Callable[[DataFrame, DataFrame], DataFrame], folds: int = 5) -> DataFrame:
    """One row per fold that has pairs: its regions, its pairs and the metrics of a model made from the other folds.

    ``pairs`` has region_id, breed_id and suitability_label. ``learn(train, test)`` makes a model from ``train``
    alone and returns ``test`` with predicted_class. The folds are learned side by side.
    """
    placed = pairs.withColumn("fold", region_fold(folds))
    sizes = {r.fold: r for r in placed.groupBy("fold").agg(F.count_distinct("region_id").alias("regions"), F.count("*").alias("pairs")).collect()}

    def judged(fold: int) -> tuple:
        train, test = (placed.where(side).drop("fold") for side in (F.col("fold") != fold, F.col("fold") == fold))
        found = macro_metrics(confusion_counts(learn(train, test))).first()
        return fold, sizes[fold].regions, sizes[fold].pairs, *[float(found[m]) for m in METRICS]

    with ThreadPoolExecutor(folds) as pool:
        rows = list(pool.map(judged, sorted(sizes)))
    columns = ["fold int", "n_regions long", "n_pairs long", *[f"{m} double" for m in METRICS]]
    return pairs.sparkSession.createDataFrame(rows, ", ".join(columns))
