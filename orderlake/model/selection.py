"""Model selection experiments: penalty tuning, threshold sweeps, feature ablation and backtesting.

Each experiment aggregates the orders into weighted examples once, then fits its models concurrently.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import is_large_order
from orderlake.functions.measures import weighted_count
from orderlake.model.classifier import SingleLabelError, fit_classifier
from orderlake.model.evaluation import compute_overall_auc, score_examples
from orderlake.model.examples import (
    TEST,
    TRAIN,
    is_training,
    filter_split,
    build_split_examples,
    split_hash,
    filter_usable_orders,
    build_weighted_examples,
)
from orderlake.model.features import FittedModel, fit_preprocessor
from orderlake.model.spec import DEFAULT_SPEC, ModelSpec
from orderlake.operators.summaries import build_summary_rows
from orderlake.reports.products import CANDIDATE_THRESHOLDS
from orderlake.session import run_concurrently


def _fit_and_evaluate(
    training: DataFrame,
    test: DataFrame,
    spec: ModelSpec,
    preparation: FittedModel | None = None,
) -> float | None:
    """Fit on `training` and return the AUC on `test`, or None if either set is missing a class."""
    try:
        model = fit_classifier(training, spec, preparation)
    except SingleLabelError:
        return None
    return compute_overall_auc(score_examples(model, test, spec.threshold))


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


def tune_penalty(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    penalties: Sequence[float] = (0.0, 0.01, 0.1),
    num_folds: int = 3,
) -> tuple[FittedModel, DataFrame]:
    """Select the penalty by cross-validation on the training set; ties go to the smaller penalty.

    Returns the best model refitted on all training rows, and one row per penalty with `cv_auc`, `is_best`
    and, for the best penalty, `holdout_auc`. Hold-out rows are not used for selection.
    """
    fold_expr = F.when(is_training(spec), split_hash(spec.seed) % num_folds)
    examples = build_weighted_examples(
        filter_usable_orders(orders),
        customers,
        products,
        spec.input_columns,
        fold=fold_expr,
    )
    fold = F.col("fold")
    training = examples.filter(fold.isNotNull())
    preprocessor = fit_preprocessor(training, spec)

    def evaluate_fold(penalty: float, fold_index: int) -> float | None:
        training_folds = training.filter(fold != fold_index)
        validation_fold = training.filter(fold == fold_index)
        return _fit_and_evaluate(
            training_folds,
            validation_fold,
            replace(spec, penalty=penalty),
            preprocessor,
        )

    def cross_validate(penalty: float) -> float | None:
        aucs = run_concurrently(
            orders.sparkSession,
            [partial(evaluate_fold, penalty, n) for n in range(num_folds)],
        )
        valid_aucs = [auc for auc in aucs if auc is not None]
        return fmean(valid_aucs) if valid_aucs else None

    results = run_concurrently(
        orders.sparkSession, [partial(cross_validate, p) for p in penalties]
    )
    cv_auc = dict(zip(penalties, results))
    best_penalty = max(
        penalties, key=lambda penalty: (cv_auc[penalty] or 0.0, -penalty)
    )
    model = fit_classifier(training, replace(spec, penalty=best_penalty), preprocessor)
    holdout_auc = compute_overall_auc(
        score_examples(model, examples.filter(fold.isNull()), spec.threshold)
    )
    rows = [
        {
            "penalty": _double_literal(penalty),
            "cv_auc": _double_literal(cv_auc[penalty]),
            "is_best": F.lit(penalty == best_penalty),
            "holdout_auc": _double_literal(
                holdout_auc if penalty == best_penalty else None
            ),
        }
        for penalty in penalties
    ]
    return model, build_summary_rows(examples, rows)


def sweep_thresholds(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Train a classifier for each large-order threshold and report the hold-out class balance and AUC."""
    examples = build_split_examples(
        filter_usable_orders(orders), customers, products, spec
    )
    training = filter_split(examples, TRAIN)
    holdout = filter_split(examples, TEST)
    preprocessor = fit_preprocessor(training, spec)
    trials = [
        partial(
            _fit_and_evaluate,
            training,
            holdout,
            replace(spec, threshold=threshold),
            preprocessor,
        )
        for threshold in thresholds
    ]
    rows = [
        {
            "threshold": F.lit(threshold),
            "holdout_rows": weighted_count(F.lit(True)),
            "positives": weighted_count(is_large_order(threshold)),
            "auc": _double_literal(auc),
        }
        for threshold, auc in zip(
            thresholds, run_concurrently(orders.sparkSession, trials)
        )
    ]
    return build_summary_rows(holdout, rows)


def run_feature_ablation(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Retrain without each feature in turn and report the hold-out AUC and its drop from the full model."""
    examples = build_split_examples(
        filter_usable_orders(orders), customers, products, spec
    )
    training = filter_split(examples, TRAIN)
    holdout = filter_split(examples, TEST)

    def evaluate_without(dropped_feature: str | None) -> float | None:
        remaining_features = tuple(
            name for name in spec.features if name != dropped_feature
        )
        return _fit_and_evaluate(
            training, holdout, replace(spec, features=remaining_features)
        )

    full_auc, *ablated_aucs = run_concurrently(
        orders.sparkSession,
        [partial(evaluate_without, name) for name in (None, *spec.features)],
    )
    rows = [
        {
            "feature_name": F.lit(name),
            "auc_without": _double_literal(auc),
            "auc_loss": _double_literal(full_auc) - _double_literal(auc),
        }
        for name, auc in zip(spec.features, ablated_aucs)
    ]
    return build_summary_rows(
        holdout, [row | {"holdout_rows": weighted_count(F.lit(True))} for row in rows]
    )


def backtest_quarters(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    year: int,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """For each quarter of `year`, report the AUC of a classifier trained only on earlier orders."""
    eligible_orders = filter_usable_orders(orders).filter(
        F.col("order_date") < date(year + 1, 1, 1)
    )
    quarter_expr = F.when(
        F.year("order_date") == year, F.quarter("order_date")
    ).otherwise(0)
    examples = build_weighted_examples(
        eligible_orders, customers, products, spec.input_columns, quarter=quarter_expr
    )

    def evaluate_quarter(quarter: int) -> dict[str, Column]:
        is_past = F.col("quarter") < quarter
        is_current = F.col("quarter") == quarter
        return {
            "quarter_start": F.lit(date(year, 3 * quarter - 2, 1)),
            "training_rows": weighted_count(is_past),
            "test_rows": weighted_count(is_current),
            "positives": weighted_count(is_current & is_large_order(spec.threshold)),
            "auc": _double_literal(
                _fit_and_evaluate(
                    examples.filter(is_past), examples.filter(is_current), spec
                )
            ),
        }

    rows = run_concurrently(
        orders.sparkSession,
        [partial(evaluate_quarter, quarter) for quarter in (1, 2, 3, 4)],
    )
    return build_summary_rows(examples, rows)
