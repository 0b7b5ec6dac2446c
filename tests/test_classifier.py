"""Check the classifier and its evaluation metrics against a reference model fitted on the unaggregated joined rows."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from orderlake.model import features
from orderlake.model.classifier import (
    SingleLabelError,
    fit_classifier,
    load_classifier,
    predict,
    save_classifier,
)
from orderlake.model.evaluation import (
    build_calibration_table,
    build_cutoff_table,
    compute_overall_auc,
)
from orderlake.model.examples import side
from orderlake.model.spec import DEFAULT_FEATURES, LEAK_FREE_FEATURES, ModelSpec
from orderlake.plans import promotion
from orderlake.queries import changes, classifier, streams
from orderlake.queries.folder import TABLES_SQL, open_folder
from orderlake.storage import files
from orderlake.storage.scratch import materialize
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.exact_model import ReferenceModel, auc, load_joined_rows
from tests.support.shops import write_dataset

TOLERANCE = 1e-3
EXAMPLES_SCHEMA = "quantity int, price double, age int, category string, weight long"


@pytest.fixture(scope="module", params=["sample_shop", "awkward_shop"])
def exact(request):
    shop = request.getfixturevalue(request.param)
    rows = load_joined_rows(shop)
    training = rows[rows.is_training]
    holdout = rows[~rows.is_training]
    model = ReferenceModel(training)
    holdout = holdout.assign(probability=model.probabilities(holdout))
    return SimpleNamespace(
        shop=shop, rows=rows, training=training, holdout=holdout, model=model
    )


def assert_same_predictions(actual, expected):
    actual = actual.toPandas()
    assert (actual.pop("prediction") == (actual.probability > 0.5)).all()
    columns = list(actual.columns)
    actual_values, expected_values = (
        pdf.sort_values(columns)[columns].to_numpy(float) for pdf in (actual, expected)
    )
    np.testing.assert_allclose(actual_values, expected_values, atol=TOLERANCE, rtol=0)


@pytest.mark.parametrize("query", [classifier.fit_classifier, classifier.save_model])
def test_coefficients(spark, exact, query):
    terms = zip(["intercept", *DEFAULT_FEATURES], exact.model.weights)
    expected = [(term, float(weight), len(exact.training)) for term, weight in terms]
    assert_same_rows(query(spark, exact.shop), expected, 0.01)


def test_published_predictions(spark, exact):
    assert_same_predictions(classifier.job_training(spark, exact.shop), exact.holdout)


def test_both_class_probabilities_are_published(spark, tiny_shop):
    predictions = classifier.publish_predictions(spark, tiny_shop).toPandas()
    assert len(predictions) == (~load_joined_rows(tiny_shop).is_training).sum()
    np.testing.assert_allclose(
        predictions.probability_small + predictions.probability_large, 1
    )


def test_published_metrics(spark, exact):
    [(joined_count,)] = collect_rows(
        run_sql(exact.shop, f"{TABLES_SQL} SELECT count(*) FROM joined_sales")
    )
    for query, model in (
        (classifier.model_metrics_report, exact.model),
        (classifier.sink_model_metrics_json, exact.model),
        (
            classifier.leak_free_metrics_report,
            ReferenceModel(exact.training, LEAK_FREE_FEATURES),
        ),
    ):
        assert_same_rows(
            query(spark, exact.shop),
            [(model.auc(exact.holdout), 50.0, joined_count)],
            TOLERANCE,
        )


def test_batch_and_streaming_feed_scores_match_reference(spark, exact):
    feed = load_joined_rows(exact.shop, "joined_deliveries")
    feed["probability"] = exact.model.probabilities(feed)
    assert_same_predictions(classifier.score_orders(spark, exact.shop), feed)
    expected_daily = [
        (day, len(rows), int(rows.label.sum()), float(rows.probability.mean()))
        for day, rows in feed.groupby(feed.sent_at.dt.date)
    ]
    assert_same_rows(
        streams.stream_score_orders(spark, exact.shop), expected_daily, TOLERANCE
    )


def test_leak_free_features(spark, exact):
    model = ReferenceModel(exact.training, LEAK_FREE_FEATURES)
    expected = exact.holdout.assign(probability=model.probabilities(exact.holdout))
    assert_same_predictions(
        classifier.leak_free_classifier(spark, exact.shop), expected
    )


def test_boosted_trees_match_or_exceed_logistic_auc(spark, exact):
    predictions = classifier.boosted_classifier(spark, exact.shop).toPandas()
    assert (len(predictions), predictions.label.sum()) == (
        len(exact.holdout),
        exact.holdout.label.sum(),
    )
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    assert auc(predictions.label, predictions.probability) >= exact.model.auc(
        exact.holdout
    )


def test_cutoff_table(spark, exact):
    scores_by_label = [
        exact.holdout.probability[exact.holdout.label == label] for label in (1, 0)
    ]
    rows = sorted(collect_rows(classifier.classifier_cutoff_table(spark, exact.shop)))
    assert [row[:3] for row in rows] == [
        (percent, *map(len, scores_by_label)) for percent in range(5, 100, 5)
    ]
    for percent, _, _, *predicted_positives in rows:
        for count, scores in zip(predicted_positives, scores_by_label):
            assert (
                (scores > percent / 100 + TOLERANCE).sum()
                <= count
                <= (scores > percent / 100 - TOLERANCE).sum()
            )


def test_calibration(spark, exact):
    scores = exact.holdout.probability
    table = (
        classifier.classifier_calibration(spark, exact.shop)
        .toPandas()
        .sort_values("bin_no")
    )
    assert list(table.bin_no) == list(range(10))
    assert {*table.holdout_rows} == {table.row_count.sum()} == {len(scores)}
    assert (
        {*table.holdout_positives}
        == {table.positives.sum()}
        == {exact.holdout.label.sum()}
    )
    assert (table.mean_probability * table.row_count).sum() == pytest.approx(
        scores.sum(), rel=TOLERANCE
    )
    for bin_edge, cumulative_count in zip(
        np.arange(1, 11) / 10, table.row_count.cumsum()
    ):
        assert (
            (scores < bin_edge - TOLERANCE).sum()
            <= cumulative_count
            <= (scores < bin_edge + TOLERANCE).sum()
        )


def test_quality_by_category(spark, exact):
    expected = [
        (
            category,
            len(rows),
            int(rows.label.sum()),
            float(rows.probability.mean()),
            exact.model.auc(rows),
        )
        for category, rows in exact.holdout.groupby("category")
    ]
    assert_same_rows(
        classifier.classifier_quality_by_category(spark, exact.shop),
        expected,
        TOLERANCE,
    )


def test_hyperparameter_tuning(spark, exact):
    training = exact.training
    fold = exact.training.draw % 3

    def cross_validate(penalty):
        models = [
            ReferenceModel(training[fold != n], penalty=penalty, prepared_on=training)
            for n in range(3)
        ]
        return float(
            np.mean([model.auc(training[fold == n]) for n, model in enumerate(models)])
        )

    cv_auc = {penalty: cross_validate(penalty) for penalty in (0.0, 0.01, 0.1)}
    best_penalty = max(cv_auc, key=cv_auc.get)
    holdout_auc = ReferenceModel(training, penalty=best_penalty).auc(exact.holdout)
    expected = [
        (p, cv_auc[p], p == best_penalty, holdout_auc if p == best_penalty else None)
        for p in cv_auc
    ]
    assert_same_rows(classifier.tune_classifier(spark, exact.shop), expected, TOLERANCE)


def test_threshold_sweep(spark, exact):
    expected = []
    for threshold in (25, 50, 100, 200):
        rows = exact.rows.assign(
            label=(exact.rows.total_amount >= threshold).astype(int)
        )
        holdout = rows[~rows.is_training]
        holdout_auc = ReferenceModel(rows[rows.is_training]).auc(holdout)
        expected.append(
            (threshold, len(holdout), int(holdout.label.sum()), holdout_auc)
        )
    assert_same_rows(
        classifier.classifier_threshold_sweep(spark, exact.shop), expected, TOLERANCE
    )


def test_feature_ablation(spark, exact):
    baseline_auc = exact.model.auc(exact.holdout)
    expected = []
    for dropped in DEFAULT_FEATURES:
        ablated_auc = ReferenceModel(
            exact.training, [f for f in DEFAULT_FEATURES if f != dropped]
        ).auc(exact.holdout)
        expected.append(
            (dropped, ablated_auc, baseline_auc - ablated_auc, len(exact.holdout))
        )
    assert_same_rows(
        classifier.classifier_feature_ablation(spark, exact.shop), expected, TOLERANCE
    )


def test_backtest(spark, exact):
    expected = []
    for quarter in pd.period_range("2024Q1", "2024Q4", freq="Q"):
        training = exact.rows[exact.rows.order_date < quarter.start_time]
        holdout = exact.rows[
            exact.rows.order_date.between(quarter.start_time, quarter.end_time)
        ]
        metrics = (
            len(training),
            len(holdout),
            int(holdout.label.sum()),
            ReferenceModel(training).auc(holdout),
        )
        expected.append((quarter.start_time.date(), *metrics))
    assert_same_rows(
        classifier.classifier_backtest(spark, exact.shop), expected, TOLERANCE
    )


def test_experiments_without_orders_report_null_auc(spark, empty_shop):
    assert [
        row[1:]
        for row in collect_rows(classifier.classifier_backtest(spark, empty_shop))
    ] == [(0, 0, 0, None)] * 4
    assert [
        row[1:]
        for row in collect_rows(
            classifier.classifier_threshold_sweep(spark, empty_shop)
        )
    ] == [(0, 0, None)] * 4


def test_split_does_not_depend_on_partitioning(spark, tiny_shop):
    orders = open_folder(spark, tiny_shop).orders()
    assert_same_rows(
        orders.select("order_id", side()),
        orders.repartition(5).select("order_id", side()),
    )


@pytest.mark.parametrize("algorithm", ["logistic", "boosted"])
@pytest.mark.parametrize("prices", [[], [1.0, 2.0], [50.0, 60.0]])
def test_training_requires_both_labels(spark, algorithm, prices):
    examples = spark.createDataFrame(
        [(1, price, 30, "Tools", 1) for price in prices], EXAMPLES_SCHEMA
    )
    with pytest.raises(SingleLabelError, match="both labels"):
        fit_classifier(examples, ModelSpec(algorithm=algorithm))


@pytest.mark.parametrize("algorithm", ["logistic", "boosted"])
def test_reloaded_model_gives_same_predictions_on_unseen_data(
    spark, tmp_path, algorithm
):
    rows = [
        (n % 5, float(n), 20 + n % 7, ["", "Tools", None][n % 3], 1 + n % 2)
        for n in range(60)
    ]
    model = fit_classifier(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), ModelSpec(algorithm=algorithm)
    )
    for _ in range(2):
        save_classifier(spark, model, str(tmp_path / "model"))
    unseen_df = spark.createDataFrame(
        [(2, 24.0, None, "Never seen", 1), (3, 18.0, 40, "", 1)], EXAMPLES_SCHEMA
    )
    reloaded = load_classifier(spark, str(tmp_path / "model"))
    before, after = (
        predict(fitted, unseen_df).collect() for fitted in (model, reloaded)
    )
    assert before == after
    for actual, expected in zip(
        after, reloaded.transform(unseen_df).collect(), strict=True
    ):
        assert actual.prediction == expected.prediction
        np.testing.assert_allclose(
            actual.probability, expected.probability.toArray(), atol=1e-12
        )


def test_imputation_and_category_indexing_use_sample_weights(spark):
    training = [
        (1, 1.0, 20, "b", 3),
        (1, 1.0, 60, "a", 1),
        (1, 1.0, None, None, 1),
        (1, 1.0, None, "a", 2),
    ]
    preprocessor = features.fit_preprocessor(
        spark.createDataFrame(training, EXAMPLES_SCHEMA)
    )
    df = spark.createDataFrame(
        [(2, 4.0, None, name, 1) for name in ("a", "b", "Unknown", "new")],
        EXAMPLES_SCHEMA,
    )
    vectors = [list(row.features) for row in preprocessor.transform(df).collect()]
    assert vectors == [[2.0, 4.0, 30.0, index] for index in range(4)]


@pytest.mark.parametrize("algorithm", ["logistic", "boosted"])
def test_high_cardinality_categories_end_to_end(spark, configured, tmp_path, algorithm):
    exprs = (
        "1 AS quantity",
        "double(id % 100) AS price",
        "30 AS age",
        "format_string('c%06d', id) AS category",
    )
    examples = materialize(
        spark.range(150_000).selectExpr(*exprs, "1 + id % 2 AS weight")
    )
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "256k",
        }
    ):
        save_classifier(
            spark,
            fit_classifier(examples, ModelSpec(algorithm=algorithm)),
            str(tmp_path / "model"),
        )
        model = load_classifier(spark, str(tmp_path / "model"))
        indexes = {
            "c000001": 0.0,
            "c149999": 74_999.0,
            "c000000": 75_000.0,
            "c149998": 149_999.0,
            "new": 150_000.0,
        }
        df = spark.createDataFrame(
            [(1, 90.0, 30, name, 1) for name in indexes], EXAMPLES_SCHEMA
        )
        scored = model.transform(df).collect()
    assert {row.category: row.features[3] for row in scored} == indexes
    assert {row.prediction for row in scored} == {1.0}


def test_interrupted_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    def fail_before_last_move(spark, moves, move_each=files.move_each):
        move_each(spark, moves[:-1])
        raise OSError("stopped")

    path = str(tmp_path / "model")
    rows = [(1, 1.0, 20, "a", 2), (1, 90.0, 20, "b", 1)]
    model = fit_classifier(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    save_classifier(spark, model, path)
    monkeypatch.setattr(files, "move_each", fail_before_last_move)
    with pytest.raises(OSError):
        save_classifier(spark, replace(model, training_rows=99), path)
    assert load_classifier(spark, path).training_rows == 3


def test_candidate_is_promoted_only_if_auc_improves_on_new_orders(
    spark, exact, tmp_path, monkeypatch
):
    merged = run_sql(
        exact.shop,
        f"SELECT * EXCLUDE (total_amount, origin) FROM ({changes.ORDERS_UPSERT_SQL})",
    )
    tables = {
        name: collect_rows(run_sql(exact.shop, f"FROM {name}"))
        for name in ("shop_customers", "shop_products")
    }
    rows = load_joined_rows(
        write_dataset(tmp_path, tables | {"shop_orders": collect_rows(merged)})
    )
    feed_ids = {
        order_id
        for (order_id,) in collect_rows(
            run_sql(exact.shop, "SELECT order_id FROM order_feed")
        )
    } - {None}
    training = rows[rows.is_training]
    holdout = rows[~rows.is_training & rows.order_id.isin(feed_ids)]
    expected = [
        (
            name,
            len(training_set),
            len(holdout),
            int(holdout.label.sum()),
            ReferenceModel(training_set).auc(holdout),
        )
        for name, training_set in (("current", exact.training), ("candidate", training))
    ]
    saved_row_counts = []
    monkeypatch.setattr(
        promotion,
        "save_classifier",
        lambda _, model, __: saved_row_counts.append(model.training_rows),
    )
    candidate, current = sorted(
        classifier.job_promote_model(spark, exact.shop).collect()
    )
    assert_same_rows([current[:-1], candidate[:-1]], expected, TOLERANCE)
    assert (candidate.is_live, current.is_live) == (
        candidate.auc > current.auc,
        candidate.auc <= current.auc,
    )
    assert saved_row_counts == [len(training)] * candidate.is_live


def test_evaluation_handles_single_class_and_empty_holdouts(spark):
    scored = spark.createDataFrame(
        [(1, 1.0, 2), (1, 0.55, 1)], "label int, score double, weight long"
    )
    assert compute_overall_auc(scored) is None
    assert compute_overall_auc(scored.limit(0)) is None
    assert (55, 3, 0, 2, 0) in collect_rows(build_cutoff_table(scored))
    assert build_cutoff_table(scored.limit(0)).count() == 19
    assert collect_rows(build_calibration_table(scored))[8:] == [
        (8, 0, 0, None, 3, 3),
        (9, 2, 2, 1.0, 3, 3),
    ]


def test_unknown_features_are_rejected():
    with pytest.raises(ValueError, match="features"):
        ModelSpec(features=("shoe_size",))
