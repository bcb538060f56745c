"""Job-scoped storage for intermediate results."""

from __future__ import annotations

from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyrail.session import default_settings, new_scratch_path
from tallyrail.sources.folders import Location

# Without this, a finished step's shuffle files remain until the JVM runs garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchSpace:
    """The steps of one job, stored as Parquet under ``spark.checkpoint.dir``.

    A stored step has no lineage and survives the loss of executors. Leaving the ``with``
    block removes the folders that were made here, except those of results.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._steps: dict[str, DataFrame | None] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._steps.values())

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back."""
        path = new_scratch_path(self._spark, "step")
        self._steps[path] = None
        with default_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(path, compression="zstd")
        self._steps[path] = stored_df = self._spark.read.schema(rows.schema).parquet(
            path
        )
        return stored_df

    def store_and_measure(
        self, rows: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, Any]:
        """Materialize a DataFrame with :meth:`store` and compute one aggregate during the write."""
        observation = Observation()
        stored_df = self.store(rows.observe(observation, aggregate.alias("value")))
        return stored_df, observation.get["value"]

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a stored DataFrame from cleanup so that the job's result can still read from it."""
        self._steps = {
            path: stored_df
            for path, stored_df in self._steps.items()
            if stored_df is not df
        }
        return df

    def store_result(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame and exclude it from cleanup."""
        return self.keep(self.store(rows))

    def drop(self, *dfs: DataFrame | None) -> None:
        """Delete the files backing the given DataFrames, ignoring any that this instance does not track."""
        for path, stored_df in list(self._steps.items()):
            if any(stored_df is df for df in dfs):
                Location(self._spark, path).remove()
                del self._steps[path]
