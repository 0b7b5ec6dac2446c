"""A persistent ledger of the files, lines or deliveries processed by each numbered run of a job."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.key_ranges import within_key_ranges
from orderlake.operators.sizes import broadcast_if_safe
from orderlake.storage import files
from orderlake.storage.scratch import scratch_table
from orderlake.storage.tables import write_table

LOAD_RUN = "load_run"


class LoadLedger:
    """A single run's view of the ledger.

    A run claims unprocessed keys, writes its output to directories named `run_folder`, and then calls
    `finish`. If it is interrupted, the next run reuses its number and overwrites those directories, so
    no data is lost or duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        entries_path: str,
        markers: str,
        key_columns: Sequence[str],
    ):
        self._spark = spark
        self._entries = entries_path
        self._markers = markers
        self._keys = list(key_columns)
        self.run = len(files.list_names(spark, markers)) + 1
        self.run_folder = f"{LOAD_RUN}={self.run}"

    def claim(self, df: DataFrame) -> DataFrame:
        """Record and return the keys in `df` that no completed run has processed. Only key columns are read."""
        new_keys_df = df.select(*self._keys)
        reader = self._spark.read.schema(new_keys_df.schema)
        if self.run > 1:
            processed_keys_df = reader.parquet(
                *[f"{self._entries}/{LOAD_RUN}={run}" for run in range(1, self.run)]
            )
            new_keys_df = new_keys_df.join(
                broadcast_if_safe(processed_keys_df), self._keys, "left_anti"
            )
        write_table(new_keys_df, f"{self._entries}/{self.run_folder}")
        return reader.parquet(f"{self._entries}/{self.run_folder}")

    def claimed_rows(self, df: DataFrame, claimed_keys_df: DataFrame) -> DataFrame:
        """Return the rows with claimed keys, skipping row groups outside the ranges of the first key column."""
        pruned_df = df.filter(within_key_ranges(claimed_keys_df, self._keys[0]))
        return pruned_df.join(
            broadcast_if_safe(claimed_keys_df), self._keys, "left_semi"
        ).select(*df.columns)

    @contextmanager
    def claimed_table(self, df: DataFrame) -> Iterator[DataFrame]:
        """Claim the rows that no completed run has processed, and yield them as a scratch table deleted on exit.

        On the first run all rows are new, so the input is scanned once and no join is needed.
        """
        if self.run == 1:
            with scratch_table(df.dropna(subset=self._keys)) as new_df:
                self.claim(new_df)
                yield new_df
        else:
            with scratch_table(self.claimed_rows(df, self.claim(df))) as new_df:
                yield new_df

    def finish(self) -> None:
        files.mark(self._spark, f"{self._markers}/{self.run}")
