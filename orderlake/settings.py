"""Job paths and thresholds, resolved from arguments, then environment variables, then defaults."""

import logging
import math
import os
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.functions.fields import ADULT_AGE, LARGE_ORDER_THRESHOLD, PREMIUM_PRICE
from orderlake.model.spec import DEFAULT_SPEC, ModelSpec
from orderlake.storage.files import require_shared_path

log = logging.getLogger(__name__)

_BOOLEAN_VALUES = {
    "true": True,
    "1": True,
    "yes": True,
    "false": False,
    "0": False,
    "no": False,
}


@dataclass(frozen=True)
class Settings:
    """Job configuration. Each field can be set by the upper-case environment variable of the same name.

    Paths can be on any file system Spark supports: local disk, HDFS or an object store.
    `from_environment` and `under` resolve unset paths relative to `lake_root`.
    """

    lake_root: str = "data"

    raw_json_path: str = "data/raw/orders"
    raw_json_lines_path: str = "data/raw/order_lines"
    raw_csv_path: str = "data/raw/customers"
    raw_xml_path: str = "data/raw/products"

    order_feed_path: str = "data/feeds/orders"
    customer_feed_path: str = "data/feeds/customers"
    product_feed_path: str = "data/feeds/products"
    repaired_files_path: str = "data/feeds/repaired_order_files"
    repaired_lines_path: str = "data/feeds/repaired_order_lines"

    processing_orders_path: str = "data/processing/orders"
    processing_customers_path: str = "data/processing/customers"
    processing_products_path: str = "data/processing/products"
    # Append-only orders tables. Point `processing_orders_path` at one to report or train on it.
    appended_orders_path: str = "data/processing/appended_orders"
    streamed_orders_path: str = "data/processing/streamed_orders"
    evolving_orders_path: str = "data/processing/evolving_orders"

    quarantine_dir: str = "data/quarantine"
    curated_dir: str = "data/curated"
    metrics_dir: str = "data/curated/metrics"
    state_dir: str = "data/state"

    large_order_threshold: float = LARGE_ORDER_THRESHOLD
    premium_price: float = PREMIUM_PRICE
    adult_age: int = ADULT_AGE
    model_features: str = ",".join(DEFAULT_SPEC.features)
    model_algorithm: str = DEFAULT_SPEC.algorithm

    text_keys: bool = False
    trim_text: bool = True
    month: str = ""
    version: int = -1
    # Deliveries, repairs and new files or lines at or after this date or time are deferred to a later run.
    cutoff: str = ""
    folder_bytes: int = 256 << 20
    file_count: int = 0
    rows_per_file: int = 5_000_000
    run_id: str = ""
    restart: bool = False
    retry_delay_seconds: float = 300.0
    trigger_interval: str = ""
    files_per_batch: int = 1000
    # Partitions for state that grows with order volume, fixed at first stream start; 0 uses Spark's setting.
    state_partitions: int = 0

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ, **overrides: str | None
    ) -> "Settings":
        """Load the settings. Invalid numeric or boolean values log a warning and fall back to the default."""
        values = {}
        for field in fields(cls):
            raw_value = overrides.pop(field.name, None) or environment.get(
                field.name.upper()
            )
            if not raw_value:
                continue
            try:
                values[field.name] = _parse_setting(raw_value, field.type)
            except (KeyError, ValueError):
                log.warning(
                    "%s=%r is not usable; using %s",
                    field.name.upper(),
                    raw_value,
                    field.default,
                )
        return cls.under(values.pop("lake_root", cls.lake_root), **values, **overrides)

    @classmethod
    def under(cls, root: str, **overrides: object) -> "Settings":
        """Create settings with the default directory layout under `root` instead of `data`."""
        paths = {
            field.name: root.rstrip("/") + field.default.removeprefix(cls.lake_root)
            for field in fields(cls)
            if field.name.endswith(("_path", "_dir"))
        }
        return cls(lake_root=root, **paths | overrides)

    def declared(self, schema: StructType) -> StructType:
        """Return `schema` with the key column type configured for this lake."""
        return schemas.with_text_keys(schema) if self.text_keys else schema

    def quarantine_path(self, name: str) -> str:
        return f"{self.quarantine_dir}/{name}"

    def state_path(self, spark: SparkSession, name: str) -> str:
        """Return the path of a job's checkpoint state, which must be on shared storage on a cluster."""
        return f"{require_shared_path(spark, self.state_dir)}/{name}"

    def curated_path(self, name: str) -> str:
        return f"{self.curated_dir}/{name}"

    @property
    def model_spec(self) -> ModelSpec:
        return ModelSpec(
            features=tuple(name.strip() for name in self.model_features.split(",")),
            threshold=self.large_order_threshold,
            algorithm=self.model_algorithm,
        )

    @property
    def dashboard_path(self) -> str:
        return f"{self.metrics_dir}/orders_metrics.json"

    @property
    def model_path(self) -> str:
        return self.curated_path("model")

    @property
    def model_metrics_path(self) -> str:
        return self.curated_path("metrics.json")

    @property
    def predictions_path(self) -> str:
        return self.curated_path("predictions")


def _parse_setting(text: str, target_type: type) -> str | bool | int | float:
    if target_type is str:
        return text
    if target_type is bool:
        return _BOOLEAN_VALUES[text.strip().lower()]
    number = target_type(text)
    if not math.isfinite(number):
        raise ValueError(f"not a finite number: {text}")
    return number
