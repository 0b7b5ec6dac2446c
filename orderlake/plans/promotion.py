"""Retrain the classifier and promote the candidate only if it outperforms the current model on new orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.fields import is_large_order
from orderlake.functions.measures import weighted_count
from orderlake.model.classifier import fit_classifier, load_classifier, save_classifier
from orderlake.model.evaluation import compute_overall_auc, score_examples
from orderlake.model.examples import (
    is_training,
    build_training_examples,
    filter_usable_orders,
    build_weighted_examples,
)
from orderlake.model.spec import FEATURE_SOURCES
from orderlake.operators.membership import filter_possible_matches
from orderlake.operators.skew import skew_aware_join
from orderlake.operators.summaries import build_summary_rows
from orderlake.session import run_concurrently
from orderlake.settings import Settings
from orderlake.sources.tables import Lake
from orderlake.storage.scratch import materialize
from orderlake.storage.tables import write_report

MODEL_COMPARISON = "model_comparison.json"


def _get_feed_holdout(lake: Lake) -> DataFrame:
    """Build weighted examples for the holdout orders in the feed, with all features so any model can score them."""
    orders, customers, products = lake.tables()
    holdout_ids = (
        lake.order_feed()
        .select("order_id")
        .filter(~is_training(lake.settings.model_spec))
        .distinct()
    )
    holdout_ids = materialize(holdout_ids)
    holdout_orders = skew_aware_join(
        filter_possible_matches(filter_usable_orders(orders), holdout_ids, "order_id"),
        holdout_ids,
        ["order_id"],
        "left_semi",
    )
    return build_weighted_examples(
        materialize(holdout_orders), customers, products, list(FEATURE_SOURCES.values())
    )


def promote_model(spark: SparkSession, settings: Settings) -> DataFrame:
    """Train a candidate on the current orders and save it if it outperforms the saved classifier.

    Both models are evaluated on the holdout orders in the feed, which neither was trained on. The
    candidate is promoted only if its AUC is strictly greater. The comparison is published and returned.
    """
    lake = Lake(spark, settings)
    spec = settings.model_spec
    current, candidate, holdout = run_concurrently(
        spark,
        [
            lambda: load_classifier(spark, settings.model_path),
            lambda: fit_classifier(build_training_examples(*lake.tables(), spec), spec),
            lambda: _get_feed_holdout(lake),
        ],
    )
    current_auc, candidate_auc = (
        compute_overall_auc(score_examples(m, holdout, spec.threshold))
        for m in (current, candidate)
    )
    should_promote = candidate_auc is not None and candidate_auc > current_auc
    if should_promote:
        save_classifier(spark, candidate, settings.model_path)

    results = ("current", current, current_auc, not should_promote), (
        "candidate",
        candidate,
        candidate_auc,
        should_promote,
    )
    rows = [
        {
            "model_name": F.lit(name),
            "training_rows": F.lit(model.training_rows).cast("bigint"),
            "test_rows": weighted_count(F.lit(True)),
            "positives": weighted_count(is_large_order(spec.threshold)),
            "auc": F.lit(auc).cast("double"),
            "is_live": F.lit(is_live),
        }
        for name, model, auc, is_live in results
    ]
    comparison = build_summary_rows(holdout, rows)
    path = settings.curated_path(MODEL_COMPARISON)
    write_report(comparison, path)
    return spark.read.json(path, comparison.schema)
