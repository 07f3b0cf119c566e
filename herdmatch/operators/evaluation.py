"""Class probabilities to predictions, rankings, stars and evaluation metrics.

All metrics derive from one ``groupBy(truth, prediction).count()``: at most
nine rows, from which every per-class and summary figure is computed in
Spark. Macro averages cover the classes seen in truth or prediction, and a
zero denominator gives 0, so an absent class never fails the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.functions.labels import (PROBABILITY_COLUMNS, argmax3, label_name, star_count,
                                        star_text)
from herdmatch.operators.rules import top_per_key
from herdmatch.operators.sampling import hash_int

CLASSES = [0, 1, 2]


def standin_probabilities(pairs: DataFrame, seed: int = 42) -> DataFrame:
    """Reproducible placeholder probabilities for testing ranking and metrics.

    ``h_k`` is the integer of the first 8 hex digits of
    ``md5('<seed>:<region_id>:<breed_id>:<k>')`` and ``p_k = (h_k + 1) / (h_0 + h_1 + h_2 + 3)``.
    """
    def h(k: int):
        text = F.concat_ws(":", F.lit(str(seed)), F.col("region_id").cast("string"),
                           F.col("breed_id").cast("string"), F.lit(str(k)))
        return hash_int(F.md5(text))

    out = pairs.withColumns({f"_h{k}": h(k) for k in CLASSES})
    total = F.col("_h0") + F.col("_h1") + F.col("_h2") + F.lit(3)
    probs = {PROBABILITY_COLUMNS[k]: (F.col(f"_h{k}") + 1) / total for k in CLASSES}
    return out.withColumns(probs).drop("_h0", "_h1", "_h2")


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add ``suitability_score`` (= P(best fit)) and ``predicted_class`` (smallest on ties)."""
    p0, p1, p2 = (F.col(c) for c in PROBABILITY_COLUMNS)
    return scored.withColumns({"suitability_score": p2, "predicted_class": argmax3(p0, p1, p2)})


def predicted_class_table(scored: DataFrame) -> DataFrame:
    """Named probabilities, score, predicted class and its name per pair."""
    out = with_prediction(scored)
    return out.select("region_id", "breed_id", *PROBABILITY_COLUMNS, "suitability_score",
                      "predicted_class", label_name(F.col("predicted_class")).alias("predicted_name"))


def top_breeds(scored: DataFrame, key: str = "region_id", n: int = 5) -> DataFrame:
    """Per ``key``, the ``n`` breeds with the highest score, ties by smaller breed_id."""
    return top_per_key(with_prediction(scored), key, "suitability_score", n)


def with_stars(ranked: DataFrame) -> DataFrame:
    """Add ``stars`` (1..5) and the ``rating`` text from the unrounded P(best fit)."""
    stars = star_count(F.col("p_best_fit"))
    return ranked.withColumn("stars", stars).withColumn("rating", star_text(F.col("stars")))


def confusion_counts(pred: DataFrame, truth: str = "suitability_label",
                     predicted: str = "predicted_class") -> DataFrame:
    """``(truth, pred, n)`` for every combination that occurs."""
    return pred.groupBy(F.col(truth).alias("truth"), F.col(predicted).alias("pred")) \
               .agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Rows for true labels 0, 1 and 2 (always all three), columns ``pred_0..pred_2``."""
    spark = counts.sparkSession
    wide = counts.groupBy("truth").agg(
        *[F.sum(F.when(F.col("pred") == k, F.col("n")).otherwise(0)).alias(f"pred_{k}") for k in CLASSES])
    classes = spark.range(len(CLASSES)).select(F.col("id").cast("int").alias("true_label"))
    out = classes.join(wide, classes.true_label == wide.truth, "left").drop("truth")
    return out.fillna(0, [f"pred_{k}" for k in CLASSES]) \
              .select("true_label", *[F.col(f"pred_{k}").cast("bigint").alias(f"pred_{k}") for k in CLASSES])


def per_class_metrics(counts: DataFrame) -> DataFrame:
    """Per class seen in truth or prediction: tp, support, predicted, precision, recall, f1."""
    sides = counts.select(F.explode(F.array(
        F.struct(F.col("truth").alias("cls"), F.lit(True).alias("is_truth"),
                 (F.col("truth") == F.col("pred")).alias("hit"), F.col("n").alias("n")),
        F.struct(F.col("pred").alias("cls"), F.lit(False).alias("is_truth"),
                 F.lit(False).alias("hit"), F.col("n").alias("n")))).alias("s")).select("s.*")
    per = sides.groupBy("cls").agg(
        F.sum(F.when(F.col("is_truth") & F.col("hit"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("is_truth"), F.col("n")).otherwise(0)).alias("support"),
        F.sum(F.when(~F.col("is_truth"), F.col("n")).otherwise(0)).alias("predicted"))
    tp, sup, prd = F.col("tp"), F.col("support"), F.col("predicted")

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    return per.withColumns({"precision": ratio(tp, prd), "recall": ratio(tp, sup),
                            "f1": ratio(2 * tp, sup + prd)})


def macro_metrics(counts: DataFrame) -> DataFrame:
    """One row: test pairs, accuracy and macro precision, recall and F1."""
    per = per_class_metrics(counts)
    return per.agg(F.sum("support").alias("n_test"),
                   (F.sum("tp") / F.sum("support")).alias("accuracy"),
                   F.avg("precision").alias("macro_precision"),
                   F.avg("recall").alias("macro_recall"),
                   F.avg("f1").alias("macro_f1"))


def classification_report(counts: DataFrame) -> DataFrame:
    """Per counted class, then accuracy, macro avg and weighted avg rows."""
    per = per_class_metrics(counts)
    classes = per.select(label_name(F.col("cls")).alias("row_name"), "precision", "recall", "f1",
                         F.col("support").cast("bigint").alias("support"), F.col("cls").alias("_order"))
    total = F.sum("support")
    summary = per.agg(
        (F.sum("tp") / total).alias("accuracy"), total.alias("n"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("wf"))
    def row(name, p, r, f, order):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.alias("f1"),
                        F.col("n").cast("bigint").alias("support"), F.lit(order).alias("_order"))

    none = F.lit(None)
    rows = summary.select(F.inline(F.array(
        row("accuracy", none, none, F.col("accuracy"), 10),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), 11),
        row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf"), 12))))
    return classes.unionByName(rows).orderBy("_order").drop("_order")


def confidence_reliability(scored: DataFrame) -> DataFrame:
    """Per number of stars from 1 to 5: pairs, those that are Best fit, the mean P(best fit) and the true share."""
    counts = scored.groupBy(star_count(F.col("p_best_fit")).alias("stars")).agg(
        F.count("*").alias("n_pairs"), F.count_if(F.col("suitability_label") == 2).alias("n_best_fit"),
        F.avg("p_best_fit").alias("mean_p_best_fit"))
    every = scored.sparkSession.range(1, 6).select(F.col("id").cast("int").alias("stars"))
    return (every.join(counts, "stars", "left").fillna(0, ["n_pairs", "n_best_fit"])
            .withColumn("best_fit_share", F.try_divide("n_best_fit", "n_pairs")))
