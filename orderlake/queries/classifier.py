"""Queries for the large-order classifier: feature engineering, training, scoring and evaluation."""

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.model import classifier, drift, evaluation, examples, features, selection
from orderlake.model.spec import DEFAULT_SPEC, LEAK_FREE_FEATURES, ModelSpec
from orderlake.plans import merges, promotion, training
from orderlake.queries.folder import (
    ORDER_COLUMNS_SQL,
    TABLES_SQL,
    open_folder,
    reporting_settings,
)
from orderlake.session import run_concurrently
from orderlake.settings import Settings
from orderlake.sources.tables import Lake, read_report

_SPLIT_SQL = """
if(('0x' || md5(concat('42:', order_id))[:8])::BIGINT % 100 < 70, 'train', 'test') AS side"""
_EXAMPLES_SQL = f"""{TABLES_SQL},
examples AS (
    SELECT * REPLACE (coalesce(category, 'Unknown') AS category), {_SPLIT_SQL}
    FROM joined_sales WHERE total_amount IS NOT NULL
),
ranked AS (
    SELECT category, count(*) AS seen, row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS place
    FROM examples WHERE side = 'train' GROUP BY category
)"""
_CATEGORY_INDEX_SQL = (
    "coalesce(place, (SELECT count(*) FROM ranked))::DOUBLE AS category_index"
)


def _with_scalar_probability(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("probability", classifier.large_order_probability())


def _fit_model(lake: Lake, spec: ModelSpec = DEFAULT_SPEC) -> features.FittedModel:
    return classifier.fit_classifier(
        examples.build_training_examples(*lake.tables(), spec), spec
    )


def _predict_labelled_holdout(model: features.FittedModel, lake: Lake) -> DataFrame:
    orders, customers, products = lake.tables()
    holdout = examples.build_order_examples(
        orders.filter(~examples.is_training()), customers, products
    )
    predictions = classifier.predict(
        model, holdout, "order_id", examples.label().alias("label")
    )
    return _with_scalar_probability(predictions.drop("total_amount"))


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_holdout(
        examples.build_split_examples(*open_folder(spark, data_dir).tables())
    )


def settings_with_saved_model(spark: SparkSession, data_dir: str) -> Settings:
    """Fit a classifier on the processed tables, save it and return settings that point to it."""
    settings = reporting_settings(spark, data_dir)
    classifier.save_classifier(
        spark, _fit_model(Lake(spark, settings)), settings.model_path
    )
    return settings


def join_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled orders joined with their customer and product columns."""
    return examples.build_labelled_orders(*open_folder(spark, data_dir).tables())


JOIN_TRAINING_SET_SQL = f"""{TABLES_SQL}
SELECT {ORDER_COLUMNS_SQL}, total_amount, first_name, last_name, email, signup_date, age, product_name,
       coalesce(category, 'Unknown') AS category, list_price, if(total_amount >= 50, 1, 0) AS label
FROM joined_sales"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to the train or test set using a deterministic 70/30 split."""
    return open_folder(spark, data_dir).orders().withColumn("side", examples.side())


SPLIT_TRAIN_TEST_SQL = (
    f"{TABLES_SQL} SELECT {ORDER_COLUMNS_SQL}, {_SPLIT_SQL} FROM sales"
)


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training row count and encoded index of each category."""
    orders, customers, products = open_folder(spark, data_dir).tables()
    weighted_examples = examples.build_weighted_examples(
        examples.filter_usable_orders(orders),
        customers,
        products,
        ["category"],
        side=examples.side(),
    )
    return features.build_category_index_table(weighted_examples, products)


INDEX_CATEGORY_SQL = f"""{_EXAMPLES_SQL}
SELECT category, coalesce(seen, 0) AS training_rows, {_CATEGORY_INDEX_SQL}
FROM (SELECT category FROM examples UNION SELECT coalesce(category, 'Unknown') FROM catalogue)
LEFT JOIN ranked USING (category)"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable order's split, label and feature vector, expanded to one column per feature."""
    tables = open_folder(spark, data_dir).tables()
    preprocessor = features.fit_preprocessor(examples.build_training_examples(*tables))
    feature_array = F.col("slots")
    return (
        preprocessor.transform(examples.build_order_examples(*tables))
        .withColumn("slots", vector_to_array(F.col("features")))
        .select(
            "order_id",
            examples.side().alias("side"),
            examples.label().alias("label"),
            *[
                feature_array[index].alias(name)
                for index, name in enumerate(DEFAULT_SPEC.features)
            ],
        )
    )


ASSEMBLE_FEATURES_SQL = f"""{_EXAMPLES_SQL}
SELECT order_id, side, if(total_amount >= 50, 1, 0) AS label, quantity::DOUBLE AS quantity, price,
       coalesce(age, (SELECT avg(age) FROM examples WHERE side = 'train'), 0) AS age,
       {_CATEGORY_INDEX_SQL}
FROM examples LEFT JOIN ranked USING (category)"""


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression model and return its coefficients."""
    train_df = examples.build_training_examples(*open_folder(spark, data_dir).tables())
    return classifier.build_coefficient_table(
        classifier.fit_classifier(train_df), train_df, DEFAULT_SPEC
    )


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients after a save/load round trip."""
    path = reporting_settings(spark, data_dir).model_path
    train_df = examples.build_training_examples(*open_folder(spark, data_dir).tables())
    classifier.save_classifier(spark, classifier.fit_classifier(train_df), path)
    return classifier.build_coefficient_table(
        classifier.load_classifier(spark, path), train_df, DEFAULT_SPEC
    )


def _run_training_job(spark: SparkSession, data_dir: str) -> Settings:
    settings = reporting_settings(spark, data_dir)
    training.train_classifier(spark, settings)
    return settings


def _train_and_read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_run_training_job(spark, data_dir).predictions_path)


def job_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its holdout predictions with the positive-class probability."""
    return _with_scalar_probability(_train_and_read_predictions(spark, data_dir))


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its holdout predictions with both class probabilities."""
    probabilities = F.col("probability")
    return (
        _train_and_read_predictions(spark, data_dir)
        .withColumns(
            {
                "probability_small": probabilities[0],
                "probability_large": probabilities[1],
            }
        )
        .drop("probability")
    )


def sink_model_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and read the metrics JSON written alongside the model and predictions."""
    settings = _run_training_job(spark, data_dir)
    return read_report(spark, settings.model_metrics_path, schemas.MODEL_METRICS)


def _read_published_metrics(spark: SparkSession, settings: Settings) -> DataFrame:
    split_df = examples.build_split_examples(
        *Lake(spark, settings).tables(), settings.model_spec
    )
    model = classifier.fit_classifier(
        examples.filter_split(split_df, examples.TRAIN), settings.model_spec
    )
    training.publish_model_metrics(model, split_df, settings)
    return read_report(spark, settings.model_metrics_path, schemas.MODEL_METRICS)


def model_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the holdout AUC, threshold and record count as JSON and read them back."""
    return _read_published_metrics(spark, reporting_settings(spark, data_dir))


def leak_free_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published metrics of a classifier trained without quantity or price paid, which leak the label."""
    settings = reporting_settings(
        spark, data_dir, model_features=",".join(LEAK_FREE_FEATURES)
    )
    return _read_published_metrics(spark, settings)


def score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the order feed with a saved and reloaded classifier."""
    settings = settings_with_saved_model(spark, data_dir)
    training.score_order_feed(spark, settings)
    predictions = spark.read.parquet(settings.curated_path(training.FEED_PREDICTIONS))
    return _with_scalar_probability(predictions).drop(
        "sent_at", "customer_id", "product_id"
    )


def job_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved classifier with one retrained after merging the order feed, and report which is live."""
    source_lake = Lake(spark, reporting_settings(spark, data_dir))
    settings = replace(
        source_lake.settings,
        processing_orders_path=source_lake.settings.curated_path("merged_orders"),
    )

    def merge_feed() -> None:
        merges.orders_table(settings).replace(source_lake.orders())
        merges.merge_order_feed(spark, settings)

    run_concurrently(
        spark,
        [
            lambda: classifier.save_classifier(
                spark, _fit_model(source_lake), settings.model_path
            ),
            merge_feed,
        ],
    )
    return promotion.promote_model(spark, settings)


def evaluate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the price-only and quantity-only baselines."""
    return evaluation.compute_baseline_aucs(open_folder(spark, data_dir).orders())


EVALUATE_AUC_SQL = f"""{TABLES_SQL},
scores AS (
    SELECT total_amount >= 50 AS is_large, unnest(['price', 'quantity']) AS score_name,
           unnest([price, quantity]) AS score
    FROM sales WHERE total_amount IS NOT NULL
),
ranks AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM scores WINDOW w AS (PARTITION BY score_name ORDER BY score)
)
SELECT score_name, count(*) FILTER (is_large) AS positives, count(*) FILTER (NOT is_large) AS negatives,
       (sum(mid_rank) FILTER (is_large) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (SELECT unnest(['price', 'quantity']) AS score_name) LEFT JOIN ranks USING (score_name)
GROUP BY score_name"""


def classifier_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout true and false positives at each probability cutoff."""
    return evaluation.build_cutoff_table(_score_holdout(spark, data_dir))


def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed large-order rate on the holdout set."""
    return evaluation.build_calibration_table(_score_holdout(spark, data_dir))


def classifier_quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a single classifier's ranking quality on the holdout set, by category."""
    return evaluation.evaluate_by_category(_score_holdout(spark, data_dir))


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated AUC per regularization setting and the holdout AUC of the saved best model."""
    return training.tune_classifier(spark, reporting_settings(spark, data_dir))


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save gradient-boosted trees using the default features and split, and return holdout predictions."""
    lake = Lake(spark, reporting_settings(spark, data_dir))
    model = _fit_model(lake, ModelSpec(algorithm="boosted"))
    classifier.save_classifier(spark, model, lake.settings.model_path)
    return _predict_labelled_holdout(model, lake)


def leak_free_classifier(
    spark: SparkSession,
    data_dir: str,
    feature_names: tuple[str, ...] = LEAK_FREE_FEATURES,
) -> DataFrame:
    """Return holdout predictions using only customer and product features by default."""
    lake = open_folder(spark, data_dir)
    return _predict_labelled_holdout(
        _fit_model(lake, ModelSpec(features=feature_names)), lake
    )


def classifier_backtest(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the AUC for each quarter of `year`, using a classifier trained on all earlier data."""
    return selection.backtest_quarters(*open_folder(spark, data_dir).tables(), year)


def classifier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout AUC for several large-order thresholds."""
    return selection.sweep_thresholds(*open_folder(spark, data_dir).tables())


def classifier_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in holdout AUC when each feature is removed."""
    return selection.run_feature_ablation(*open_folder(spark, data_dir).tables())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the stored orders and the order feed."""
    lake = open_folder(spark, data_dir)
    return drift.compute_feature_drift(
        lake.orders(), lake.order_feed(), lake.customers(), lake.products()
    )


FEATURE_DRIFT_SQL = f"""{TABLES_SQL},
observed AS (
    SELECT is_stored, unnest(['quantity', 'price', 'age', 'category']) AS feature_name,
           unnest([quantity, price, age, 0]) AS number,
           unnest(['', '', '', coalesce(category, 'Unknown')]) AS word
    FROM (SELECT *, true AS is_stored FROM joined_sales
          UNION ALL BY NAME SELECT *, false AS is_stored FROM joined_deliveries)
),
counts AS (
    SELECT feature_name, number, word, count(*) FILTER (is_stored) AS s,
           count(*) FILTER (NOT is_stored) AS f
    FROM observed WHERE number IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, nullif(sum(s) OVER whole, 0) AS all_s, nullif(sum(f) OVER whole, 0) AS all_f,
           abs(s / all_s - f / all_f) AS gap,
           abs(sum(s) OVER upto / all_s - sum(f) OVER upto / all_f) AS running_gap
    FROM counts WINDOW whole AS (PARTITION BY feature_name),
                       upto AS (PARTITION BY feature_name ORDER BY number)
)
SELECT feature_name, coalesce(sum(s), 0)::BIGINT AS stored_rows, coalesce(sum(f), 0)::BIGINT AS feed_rows,
       if(feature_name = 'category', sum(gap) / 2, max(running_gap)) AS distance
FROM (SELECT unnest(['quantity', 'price', 'age', 'category']) AS feature_name)
LEFT JOIN gaps USING (feature_name) GROUP BY feature_name"""
