"""Reference logistic regression: maximum likelihood via Newton's method on unaggregated joined rows."""

import hashlib
from collections import Counter

import numpy as np

from orderlake.model.spec import DEFAULT_FEATURES
from orderlake.queries.folder import TABLES_SQL
from tests.support.compare import run_sql


def load_joined_rows(data_dir, table="joined_sales", threshold=50.0):
    """Load joined rows with a non-null `total_amount` into pandas, adding `label`, `draw` and `is_training`."""
    arrow_table = run_sql(
        data_dir, f"{TABLES_SQL} FROM {table} WHERE total_amount IS NOT NULL"
    )
    hash_inputs = [
        f"42:{'' if order_id is None else order_id}"
        for order_id in arrow_table["order_id"].to_pylist()
    ]
    pdf = arrow_table.to_pandas(date_as_object=False)
    pdf["draw"] = [
        int(hashlib.md5(text.encode()).hexdigest()[:8], 16) for text in hash_inputs
    ]
    return pdf.assign(
        category=pdf.category.fillna("Unknown"),
        label=(pdf.total_amount >= threshold).astype(int),
        is_training=pdf.draw % 100 < 70,
    )


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    if not len(positives) or not len(negatives):
        return None
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.sum() / 2 / len(positives) / len(negatives))


def _sigmoid(margins):
    return 1 / (1 + np.exp(-np.clip(margins, -700, 700)))


class ReferenceModel:
    def __init__(
        self, training, features=DEFAULT_FEATURES, penalty=0.0, prepared_on=None
    ):
        prepared_on = training if prepared_on is None else prepared_on
        counts = Counter(prepared_on.category)
        self.index = {
            name: n
            for n, name in enumerate(sorted(counts, key=lambda c: (-counts[c], c)))
        }
        self.means = prepared_on[["age", "list_price"]].mean().to_dict()
        self.features = list(features)

        matrix = self._matrix(training)
        labels = training.label.to_numpy()
        ridge = np.diag(penalty * matrix.var(axis=0, ddof=1))
        self.weights = np.zeros(matrix.shape[1])
        for _ in range(30):
            p = _sigmoid(matrix @ self.weights)
            gradient = matrix.T @ (p - labels) / len(labels) + ridge @ self.weights
            hessian = (matrix.T * (p * (1 - p))) @ matrix / len(labels) + ridge
            self.weights -= np.linalg.solve(hessian, gradient)
        assert np.abs(gradient).max() < 1e-8

    def _matrix(self, pdf):
        imputed_pdf = pdf.fillna(self.means).assign(
            category_index=pdf.category.map(self.index).fillna(len(self.index))
        )
        return np.column_stack(
            [np.ones(len(pdf)), imputed_pdf[self.features].to_numpy(float)]
        )

    def probabilities(self, pdf):
        return _sigmoid(self._matrix(pdf) @ self.weights)

    def auc(self, pdf):
        return auc(pdf.label, self.probabilities(pdf))
