"""Fit, save and apply the large-order classifier."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.fields import order_amount
from orderlake.functions.measures import (
    WEIGHT,
    sum_or_zero,
    weighted_count,
    weighted_sum,
)
from orderlake.model.examples import label
from orderlake.model.features import CategoryIndex, FittedModel, fit_preprocessor
from orderlake.model.spec import DEFAULT_SPEC, ModelSpec
from orderlake.operators.sizes import coalesce_small_input
from orderlake.operators.summaries import build_summary_rows
from orderlake.session import run_concurrently
from orderlake.storage import files

log = logging.getLogger(__name__)

_CUTOFF = 0.5
# The trees treat the category index as ordinal, so `maxBins` need not grow with category cardinality.
_GBT_PARAMS = {"maxIter": 5, "maxDepth": 6, "stepSize": 0.5, "maxBins": 128}


class SingleLabelError(ValueError):
    """Raised when the training data does not contain both classes (large and other orders)."""


def _compute_class_balance(training: DataFrame) -> Row:
    return training.agg(
        sum_or_zero(WEIGHT).alias("rows"),
        weighted_count(F.col("label") == 1).alias("positives"),
        weighted_sum(WEIGHT).alias("squared_weights"),
    ).first()


def _fit_logistic(preprocessed: DataFrame, spec: ModelSpec, balance: Row):
    # MLlib's standardisation assumes reliability weights, but these are frequency weights. This
    # correction gives the penalty the strength it would have on the unaggregated rows.
    weight_correction = (balance.rows - balance.squared_weights / balance.rows) / (
        balance.rows - 1
    )
    model = LogisticRegression(
        maxIter=spec.max_iterations,
        regParam=spec.penalty * weight_correction,
        weightCol=WEIGHT,
    ).fit(preprocessed)
    if model.summary.totalIterations >= spec.max_iterations:
        log.warning(
            "the fit used all its %d iterations and may not have converged",
            spec.max_iterations,
        )
    return model


def fit_classifier(
    training: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    preprocessor: FittedModel | None = None,
) -> FittedModel:
    """Fit the classifier on weighted examples, first fitting a preprocessor if none is given."""
    training = training.withColumn("label", label(spec.threshold))
    balance, preprocessor = run_concurrently(
        training.sparkSession,
        [
            lambda: _compute_class_balance(training),
            lambda: preprocessor or fit_preprocessor(training, spec),
        ],
    )
    if not 0 < balance.positives < balance.rows:
        raise SingleLabelError(
            f"training needs both labels, but {balance.positives} of {balance.rows} training rows "
            f"reach the large-order threshold of {spec.threshold}"
        )
    preprocessed = preprocessor.transform(coalesce_small_input(training))
    if spec.algorithm == "boosted":
        classifier = GBTClassifier(**_GBT_PARAMS, seed=spec.seed, weightCol=WEIGHT).fit(
            preprocessed
        )
    else:
        classifier = _fit_logistic(preprocessed, spec, balance)
    return preprocessor.with_stages([*preprocessor.pipeline.stages, classifier])


def _model_history_path(path: str) -> str:
    return f"{path.rstrip('/')}_history"


def save_classifier(spark: SparkSession, model: FittedModel, path: str) -> None:
    """Save the model and its preprocessor, archiving the previous version in `<path>_history`.

    The model is staged next to `path` and then moved into place, so an interrupted save never leaves a partial model.
    """
    staging = files.TempDirectory(spark, files.parent(spark, path), prefix="_incoming-")
    history_path = _model_history_path(path)
    try:
        staged_model_path = f"{staging.path}/model"
        staged_index_path = f"{staging.path}/categories"
        writes = [lambda: model.pipeline.write().session(spark).save(staged_model_path)]
        moves = []
        if model.categories:
            writes.append(
                lambda: model.categories.table.write.parquet(staged_index_path)
            )
            moves.append((staged_index_path, f"{staged_model_path}/categories"))
        run_concurrently(spark, writes)
        files.write_json(
            spark,
            f"{staged_model_path}/training.json",
            {"training_rows": model.training_rows},
        )
        if files.exists(spark, path):
            latest_version = max(
                map(int, files.list_names(spark, history_path)), default=0
            )
            moves.append((path, f"{history_path}/{latest_version + 1:06d}"))
        files.move_each(spark, [*moves, (staged_model_path, path)])
    finally:
        staging.remove()


def load_classifier(spark: SparkSession, path: str) -> FittedModel:
    """Load the model, or the previous version if a save failed between moves. Later saves do not affect the result."""
    if not files.exists(spark, path) and (
        versions := files.list_names(spark, _model_history_path(path))
    ):
        path = f"{_model_history_path(path)}/{versions[-1]}"
    pipeline = PipelineModel.read().session(spark).load(path)
    index_path = f"{path}/categories"
    categories = (
        CategoryIndex.of(spark.read.parquet(index_path))
        if files.exists(spark, index_path)
        else None
    )
    return FittedModel(
        categories, pipeline, **files.read_json(spark, f"{path}/training.json")
    )


def with_score(model: FittedModel, examples: DataFrame) -> DataFrame:
    """Add `score`: the probability that the example is a large order.

    A logistic model is applied as a single column expression. This matches the result of its
    `transform` without building three vectors per row.
    """
    *preprocessing_stages, assembler, classifier = model.pipeline.stages
    if isinstance(classifier, LogisticRegressionModel):
        coefficients = zip(
            assembler.getInputCols(), classifier.coefficients.toArray().tolist()
        )
        log_odds = sum(
            (F.col(name) * coefficient for name, coefficient in coefficients),
            F.lit(classifier.intercept),
        )
        transformed = model.with_stages(preprocessing_stages).transform(examples)
        score = 1 / (1 + F.exp(-log_odds))
    else:
        transformed = model.transform(examples)
        score = vector_to_array(F.col("probability"))[1]
    return transformed.select(*examples.columns, score.alias("score"))


def predict(
    model: FittedModel, examples: DataFrame, *passthrough_columns: str | Column
) -> DataFrame:
    """Return `passthrough_columns`, `total_amount`, `prediction` and a per-class `probability` array."""
    score = F.col("score")
    return with_score(model, examples).select(
        *passthrough_columns,
        order_amount().alias("total_amount"),
        (score > _CUTOFF).cast("double").alias("prediction"),
        F.array(1 - score, score).alias("probability"),
    )


def large_order_probability() -> Column:
    """Return the probability of label 1 from the output of `predict`."""
    return F.col("probability")[1]


def build_coefficient_table(
    model: FittedModel, training: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Return a logistic model's intercept and log-odds coefficients for the unscaled features."""
    classifier = model.pipeline.stages[-1]
    coefficients = {
        "intercept": classifier.intercept,
        **dict(zip(spec.features, classifier.coefficients)),
    }
    terms = [
        {
            "term": F.lit(term),
            "coefficient": F.lit(float(coefficient)),
            "training_rows": F.sum(WEIGHT),
        }
        for term, coefficient in coefficients.items()
    ]
    return build_summary_rows(training, terms)
