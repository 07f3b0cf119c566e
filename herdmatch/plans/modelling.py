"""Jobs of the modelling path: split, encoding, metrics, model and recommendations.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The split, the
fitted encoding and the model are built once per data folder and stored
below the session's checkpoint folder, so every job of a session (and later
sessions over unchanged inputs) reuses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdmatch.functions.labels import PROBABILITY_COLUMNS
from herdmatch.operators import (boosting, candidates, comparison, evaluation, features, importance, neighbours,
                                 recommend, sampling, unseen, validation)
from herdmatch.plans.workspace import Workspace


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.of(spark, data_dir)


# Split and encoding ----------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible labelled pairs with the exact, reproducible 30 % test flag."""
    return _ws(spark, data_dir).split.select("region_id", "breed_id", "suitability_label", "in_test")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, left-out, test and training pairs per label."""
    ws = _ws(spark, data_dir)
    return sampling.split_summary(ws.labelled, ws.split)


def model_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role (excluded, numeric, categorical) and ordinal of each grid column."""
    ws = _ws(spark, data_dir)
    return features.feature_roles(spark, ws.grid.withColumn(
        "suitability_label", F.lit(0).cast("int")).schema)


def numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each numeric feature over training pairs."""
    return features.scaling_stats(_ws(spark, data_dir).train_rows) \
        .select(F.col("ordinal").cast("int").alias("ordinal"), "feature", "mean", "std")


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot levels learned from training pairs with their vector positions."""
    return features.category_levels(spark, _ws(spark, data_dir).encoding)


def pair_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector of every eligible pair, encoded with training statistics."""
    return _ws(spark, data_dir).matrix


# Predictions and metrics on reproducible stand-in probabilities ---------------

def standin_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named probabilities, score and predicted class for every labelled pair."""
    return evaluation.predicted_class_table(_ws(spark, data_dir).standin_scored)


def standin_top_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best breeds per joined region by the stand-in best-fit probability."""
    top = evaluation.top_breeds(_ws(spark, data_dir).standin_scored)
    return top.select("region_id", "rank", "breed_id", "breed_name", *PROBABILITY_COLUMNS,
                      "suitability_score")


def standin_star_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star ratings of the stand-in top breeds."""
    top = evaluation.with_stars(evaluation.top_breeds(_ws(spark, data_dir).standin_scored))
    return top.select("region_id", "rank", "breed_id", "p_best_fit", "stars", "rating")


def _standin_test_counts(ws: Workspace) -> DataFrame:
    test = ws.split.where(F.col("in_test")).select("region_id", "breed_id", "suitability_label")
    scored = evaluation.with_prediction(evaluation.standin_probabilities(test))
    return evaluation.confusion_counts(scored)


def standin_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of stand-in predictions on the test pairs."""
    return evaluation.confusion_matrix(_standin_test_counts(_ws(spark, data_dir)))


def standin_macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro metrics of stand-in predictions on the test pairs."""
    return evaluation.macro_metrics(_standin_test_counts(_ws(spark, data_dir)))


def standin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of stand-in predictions on the test pairs."""
    return evaluation.classification_report(_standin_test_counts(_ws(spark, data_dir)))


# The boosted model ------------------------------------------------------------

def nearest_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest training pairs of the same label for every training pair."""
    ws = _ws(spark, data_dir)
    columns = importance.feature_columns(ws.encoding)
    site = [i for name, places in columns.items() if name in candidates.CONDITION_COLUMNS for i in places]
    traits = [i for name, places in columns.items() if name not in candidates.CONDITION_COLUMNS for i in places]
    return neighbours.same_label_neighbours(ws.matrix.where("NOT in_test"), site, traits)


def balanced_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training vectors with SMOTE rows so every label is as large as the largest."""
    return _ws(spark, data_dir).balanced


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model as a table of tree slots (class, round, slot, split or leaf)."""
    return _ws(spark, data_dir).model.to_frame(spark)


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training multiclass log-loss after each boosting round."""
    curve = _ws(spark, data_dir).model.loss_curve
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(curve, start=1)],
                                 "round int, train_logloss double")


def _scored_pairs(ws: Workspace, test_only: bool) -> DataFrame:
    rows = ws.matrix.where(F.col("in_test")) if test_only else ws.matrix
    return recommend.score(rows, ws.encoding, ws.model, features="features")


def test_pair_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model probabilities and predicted class of every test pair."""
    scored = _scored_pairs(_ws(spark, data_dir), test_only=True)
    return scored.select("region_id", "breed_id", "suitability_label", *PROBABILITY_COLUMNS,
                         "suitability_score", "predicted_class")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out classification report of the model (trained and stored on first use).

    The labelled split, balanced training rows, encoding and model are stored
    in the work folder; the confusion counts and report are written there too.
    """
    ws = _ws(spark, data_dir)
    counts = ws.stored("test_confusion_counts",
                       lambda: evaluation.confusion_counts(_scored_pairs(ws, test_only=True)))
    return ws.stored("test_report", lambda: evaluation.classification_report(counts))


def model_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, how often the model's predicted class equals the rule label."""
    scored = _scored_pairs(_ws(spark, data_dir), test_only=False)
    agree = (F.col("predicted_class") == F.col("suitability_label")).cast("int")
    return (scored.groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum(agree).cast("bigint").alias("n_agree"))
            .withColumn("agreement", F.col("n_agree") / F.col("n_pairs")))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of the boosted trees beside a random forest and a support vector machine, stored."""
    ws = _ws(spark, data_dir)
    return ws.stored("model_comparison", lambda: comparison.compare_models(
        ws.balanced, ws.matrix.where("in_test"), _scored_pairs(ws, test_only=True)))


def condition_and_trait_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much accuracy the model loses on the test pairs once a condition or trait is shuffled."""
    ws = _ws(spark, data_dir)
    test = ws.matrix.where("in_test").drop("in_test")
    return ws.stored("feature_importance", lambda: importance.feature_importance(test, ws.encoding, ws.model))


def star_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often test pairs with one to five stars really are Best fit."""
    return evaluation.confidence_reliability(_scored_pairs(_ws(spark, data_dir), test_only=True))


def unseen_region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics on each fifth of the regions of a model made from the others, stored."""
    ws = _ws(spark, data_dir)
    # Both tables are written here, before the folds read them side by side.
    pairs, _ = ws.split.select("region_id", "breed_id", "suitability_label"), ws.stored_regions
    return ws.stored("unseen_regions", lambda: unseen.evaluate_unseen_regions(pairs, ws.predicted_unseen))


def save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test pairs with the model in memory and with its stored copy read in a new session."""
    ws = _ws(spark, data_dir)
    # Regions and breeds are encoded before they are paired, by the encoding in memory and by the stored one.
    test = ws.split.where(F.col("in_test")).select("region_id", "breed_id")
    before = recommend.score(ws.encoded(test, ws.encoding), ws.encoding, ws.model, features="features") \
        .select("region_id", "breed_id", F.col("p_best_fit").alias("p_best_fit_before"))
    fresh = spark.newSession()
    model = boosting.BoostedModel.from_frame(fresh.read.parquet(f"{ws.model_dir()}/trees"))
    encoding = features.Encoding.from_json(fresh.read.text(ws.work_dir("encoding")).first()[0])
    after = recommend.score(ws.encoded(test, encoding), encoding, model, features="features") \
        .select("region_id", "breed_id", F.col("p_best_fit").alias("p_best_fit_after"))
    return (before.join(after, ["region_id", "breed_id"])
            .withColumn("equal_scores", F.col("p_best_fit_before") == F.col("p_best_fit_after")))


# Recommendations ----------------------------------------------------------------

def every_region_top_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best breeds by the model for every complete joined region, stored as a table."""
    ws = _ws(spark, data_dir)
    return ws.stored("region_recommendations", lambda: recommend.region_rankings(
        ws.joined, ws.tables.breeds, ws.encoding, ws.model, 5))


def lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top breeds for each answerable lookup request, keyed by lookup_id and stored as a table."""
    ws = _ws(spark, data_dir)
    return ws.stored_answers("lookup_answers", lambda: recommend.lookup_recommendations(
        ws.tables.lookups, ws.stored_regions, ws.tables.breeds, ws.encoding, ws.model))


def lookup_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests that get no answer, with the reason."""
    ws = _ws(spark, data_dir)
    return recommend.lookup_rejections(ws.tables.lookups, ws.joined, ws.presence)


def scenario_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of every valid what-if scenario paired with every scorable breed."""
    ws = _ws(spark, data_dir)
    pairs = recommend.scenario_pairs(validation.scenario_validation(ws.tables.scenarios),
                                     ws.tables.breeds, ws.encoding)
    return ws.encoding.encode(pairs).select("request_id", "breed_id", "features")


def scenario_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best breeds with star ratings for each valid what-if request, stored as a table."""
    ws = _ws(spark, data_dir)
    return ws.stored_answers("scenario_answers", lambda: recommend.scenario_recommendations(
        validation.scenario_validation(ws.tables.scenarios), ws.tables.breeds, ws.encoding, ws.model))


def scenario_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid what-if requests with every reason."""
    checked = validation.scenario_validation(_ws(spark, data_dir).tables.scenarios)
    return checked.where(~F.col("valid")).select("request_id", "reasons")
