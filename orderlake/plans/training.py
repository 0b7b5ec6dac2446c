"""Jobs that train, publish and apply the large-order classifier."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.measures import WEIGHT, sum_or_zero
from orderlake.model.classifier import (
    fit_classifier,
    load_classifier,
    predict,
    save_classifier,
)
from orderlake.model.evaluation import compute_overall_auc, score_examples
from orderlake.model.examples import (
    TEST,
    TRAIN,
    aggregate_examples,
    filter_split,
    build_order_examples,
    side,
    build_weighted_orders,
)
from orderlake.model.features import FittedModel
from orderlake.model.selection import tune_penalty
from orderlake.plans.validation import warn_on_duplicate_ids
from orderlake.session import run_concurrently
from orderlake.settings import Settings
from orderlake.sources.tables import Lake
from orderlake.storage.scratch import scratch_table
from orderlake.storage.tables import write_report, write_table

log = logging.getLogger(__name__)

FEED_PREDICTIONS = "feed_predictions"


def predict_holdout(model: FittedModel, joined: DataFrame) -> DataFrame:
    """Return each hold-out order's IDs, amount, prediction and class probabilities, repeated `weight` times."""
    predictions = predict(
        model, filter_split(joined, TEST), *schemas.KEY_COLUMNS, WEIGHT
    )
    return predictions.withColumn(WEIGHT, F.explode(F.sequence(F.lit(1), WEIGHT))).drop(
        WEIGHT
    )


def feed_predictions(
    model: FittedModel, order_feed: DataFrame, lake: Lake
) -> DataFrame:
    """Score order feed records. Unknown customers and unseen categories use the model's imputation values."""
    examples = build_order_examples(order_feed, lake.customers(), lake.products())
    return predict(
        model, examples, *schemas.DELIVERY.fieldNames(), *schemas.KEY_COLUMNS
    )


def publish_model_metrics(
    model: FittedModel, examples: DataFrame, settings: Settings
) -> None:
    """Overwrite the metrics JSON with the hold-out AUC, large-order threshold and joined order count."""
    threshold = settings.large_order_threshold
    auc = compute_overall_auc(
        score_examples(model, filter_split(examples, TEST), threshold)
    )
    log.info("hold-out AUC: %s", auc)
    metrics = examples.agg(
        F.lit(auc).cast("double").alias("auc"),
        F.lit(float(threshold)).alias("large_order_threshold"),
        sum_or_zero(WEIGHT).alias("record_count"),
    )
    write_report(metrics, settings.model_metrics_path)


def train_classifier(spark: SparkSession, settings: Settings) -> None:
    """Train the classifier and overwrite the saved model, hold-out predictions and metrics.

    Orders are joined once, and a narrow projection is reused for both the examples and the predictions.
    """
    spec = settings.model_spec
    orders, customers, products = Lake(spark, settings).tables()
    weighted = build_weighted_orders(
        orders, customers, products, spec.input_columns
    ).withColumn("side", side(spec))
    with scratch_table(
        weighted.select(*schemas.KEY_COLUMNS, *spec.input_columns, "side", WEIGHT)
    ) as joined:
        examples, _ = run_concurrently(
            spark,
            [
                lambda: aggregate_examples(joined, [*spec.input_columns, "side"]),
                lambda: warn_on_duplicate_ids(customers, products),
            ],
        )
        model = fit_classifier(filter_split(examples, TRAIN), spec)
        run_concurrently(
            spark,
            [
                lambda: write_table(
                    predict_holdout(model, joined), settings.predictions_path
                ),
                lambda: save_classifier(spark, model, settings.model_path),
                lambda: publish_model_metrics(model, examples, settings),
            ],
        )


def tune_classifier(spark: SparkSession, settings: Settings) -> DataFrame:
    """Tune the regularization penalty by cross-validation, save the best model and return the results."""
    best_model, cv_results = tune_penalty(
        *Lake(spark, settings).tables(), settings.model_spec
    )
    save_classifier(spark, best_model, settings.model_path)
    return cv_results


def score_order_feed(spark: SparkSession, settings: Settings) -> None:
    """Score the order feed with the saved model, without refitting."""
    lake = Lake(spark, settings)
    predictions = feed_predictions(
        load_classifier(spark, settings.model_path), lake.order_feed(), lake
    )
    write_table(predictions, settings.curated_path(FEED_PREDICTIONS))
