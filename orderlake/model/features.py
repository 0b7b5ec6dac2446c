"""Feature preprocessing: imputation and category indexing, fitted on training examples only.

MLlib's `Imputer` and `StringIndexer` ignore weights, and the indexer holds every category in memory.
Here the means are computed in one aggregation and applied by a standard pipeline stage, and the index
is a lookup table joined to the data, so it scales to any number of categories.
"""

from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.fields import category_or_unknown
from orderlake.functions.measures import (
    WEIGHT,
    sum_or_zero,
    weighted_count,
    weighted_sum,
)
from orderlake.model.examples import TRAIN
from orderlake.model.spec import DEFAULT_SPEC, ModelSpec
from orderlake.operators.ranking import with_position
from orderlake.operators.sizes import broadcast_if_safe, fits_broadcast, fits_one_task
from orderlake.operators.skew import compute_salt_counts, salted_left_join
from orderlake.session import run_concurrently
from orderlake.storage.scratch import materialize

CATEGORY_INDEX = "category_index"

_CATEGORY = "_category"


@dataclass(frozen=True)
class CategoryIndex:
    """A lookup `table` mapping each `category` seen in training to its training `weight` and `category_index`.

    `salts` is set if the table is too large to broadcast. It is derived from the weights, so joins need no extra scan.
    """

    table: DataFrame
    salts: Column | None

    @classmethod
    def of(cls, df: DataFrame) -> "CategoryIndex":
        """Materialize `df` to decouple it from its source, and check once whether it can be broadcast."""
        table = materialize(df)
        if fits_broadcast(table):
            return cls(table, None)
        return cls(
            table,
            *compute_salt_counts(
                table.withColumnRenamed("category", _CATEGORY), [[_CATEGORY]], WEIGHT
            ),
        )

    def join_to(self, df: DataFrame) -> DataFrame:
        """Add `category_index`, which is null for categories not seen in training."""
        keyed = df.withColumn(_CATEGORY, category_or_unknown())
        index = self.table.select(F.col("category").alias(_CATEGORY), CATEGORY_INDEX)
        if self.salts is None:
            return keyed.join(F.broadcast(index), _CATEGORY, "left").drop(_CATEGORY)
        return salted_left_join(keyed, index, [_CATEGORY], self.salts).drop(_CATEGORY)


@dataclass(frozen=True)
class FittedModel:
    """A standard MLlib pipeline and, if used as a feature, the category index, fitted on `training_rows` rows."""

    categories: CategoryIndex | None
    pipeline: PipelineModel
    training_rows: int

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(
            self.categories.join_to(df) if self.categories else df
        )

    def with_stages(self, stages: list[Transformer]) -> "FittedModel":
        return replace(self, pipeline=PipelineModel(stages))


def _rank_categories(training: DataFrame) -> DataFrame:
    """Index categories from 0 by descending frequency, breaking ties by code point order."""
    counts = training.groupBy(category_or_unknown().alias("category")).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    sort_keys = [F.desc(WEIGHT), F.col("category")]
    if fits_one_task(training):
        ranked = counts.withColumn(
            CATEGORY_INDEX, F.row_number().over(Window.orderBy(*sort_keys)) - 1
        )
    else:
        ranked = with_position(counts, CATEGORY_INDEX, sort_keys)
    return ranked.select("category", WEIGHT, F.col(CATEGORY_INDEX).cast("double"))


def fit_preprocessor(
    training: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> FittedModel:
    """Fit a preprocessor that adds the `features` vector, using weighted training examples.

    Null numeric values are imputed with the training mean, or 0 if there is none. Categories are indexed
    from 0 by descending frequency, and all unseen categories share the next index.
    """

    def build_fill_value(name: str) -> Column:
        if name == CATEGORY_INDEX:
            return F.count_distinct(category_or_unknown())
        return F.coalesce(
            F.try_divide(weighted_sum(name), weighted_count(F.col(name).isNotNull())),
            F.lit(0.0),
        )

    statistics = training.agg(
        sum_or_zero(WEIGHT), *map(build_fill_value, spec.features)
    )
    [(training_rows, *fill_values)], categories = run_concurrently(
        training.sparkSession,
        [
            statistics.collect,
            lambda: (
                CategoryIndex.of(_rank_categories(training))
                if CATEGORY_INDEX in spec.features
                else None
            ),
        ],
    )
    impute_exprs = [
        f"coalesce(double({name}), double('{value!r}')) AS {name}_filled"
        for name, value in zip(spec.features, fill_values)
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"{name}_filled" for name in spec.features], outputCol="features"
        ),
    ]
    return FittedModel(categories, PipelineModel(stages), training_rows)


def build_category_index_table(examples: DataFrame, products: DataFrame) -> DataFrame:
    """Return the training row count and index of each category in the weighted examples or the catalogue."""
    is_training = F.col("side") == TRAIN
    index = materialize(_rank_categories(examples.filter(is_training)).drop(WEIGHT))
    return (
        examples.unionByName(products.select("category"), allowMissingColumns=True)
        .groupBy(category_or_unknown().alias("category"))
        .agg(weighted_count(is_training).alias("training_rows"))
        .join(broadcast_if_safe(index), "category", "left")
        .fillna({CATEGORY_INDEX: index.count()})
    )
