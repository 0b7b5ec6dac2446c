"""Configuration for a training run."""

from dataclasses import dataclass

from orderlake.functions.fields import LARGE_ORDER_THRESHOLD

# Maps each feature to its source column. `price` comes from the order, `list_price` from the catalogue.
FEATURE_SOURCES = {
    "quantity": "quantity",
    "price": "price",
    "age": "age",
    "list_price": "list_price",
    "category_index": "category",
}

# Target leakage: the label is derived from quantity and price, so these features inflate the metrics.
DEFAULT_FEATURES = ("quantity", "price", "age", "category_index")
# Features available before the order is placed.
LEAK_FREE_FEATURES = ("list_price", "age", "category_index")

ALGORITHMS = ("logistic", "boosted")


@dataclass(frozen=True)
class ModelSpec:
    """Training parameters. `max_iterations` and `penalty` (L2, on standardised coefficients) are logistic-only."""

    features: tuple[str, ...] = DEFAULT_FEATURES
    threshold: float = LARGE_ORDER_THRESHOLD
    algorithm: str = "logistic"
    max_iterations: int = 20
    penalty: float = 0.0
    seed: int = 42
    training_percent: int = 70

    def __post_init__(self) -> None:
        if not self.features or not set(self.features) <= FEATURE_SOURCES.keys():
            raise ValueError(
                f"features must be among {list(FEATURE_SOURCES)}, got {self.features}"
            )
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"algorithm must be one of {ALGORITHMS}, got {self.algorithm!r}"
            )

    @property
    def input_columns(self) -> list[str]:
        """The source columns of the label and the features."""
        return list(
            dict.fromkeys(
                ["quantity", "price", *map(FEATURE_SOURCES.get, self.features)]
            )
        )


DEFAULT_SPEC = ModelSpec()
