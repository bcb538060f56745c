"""Read the core tables from the operational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyrail.entities import SOURCE_SCHEMA, Entity
from tallyrail.session import materialize
from tallyrail.sources.catalog import CORE


@dataclass(frozen=True)
class Database:
    """A JDBC source; ``options`` holds additional Spark JDBC options, such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    ids_per_connection: int = 250_000

    def rows_above(
        self, spark: SparkSession, entity: Entity, watermark: int
    ) -> DataFrame:
        """Return the rows with ids above the watermark, using a single read partitioned by id range.

        The source table keeps changing, so the rows are materialized to scratch space. This keeps the
        published messages and the new watermark consistent, even if a task is retried.
        """
        min_id, max_id = self.load(spark, self.span_options(entity, watermark)).first()
        if min_id is None:
            return CORE[entity].empty(spark)
        return materialize(
            CORE[entity].conform(
                self.load(spark, self.range_options(entity, min_id, max_id))
            )
        )

    def span_options(self, entity: Entity, watermark: int) -> dict[str, str]:
        """Build JDBC options to query the min and max id above the watermark, using the primary key index."""
        id_col = entity.id_column
        return {
            "query": f"SELECT min({id_col}) AS first_id, max({id_col}) AS last_id "
            f"FROM {SOURCE_SCHEMA}.{entity.name} WHERE {id_col} > {watermark:d}"
        }

    def range_options(self, entity: Entity, min_id: int, max_id: int) -> dict[str, str]:
        """Build JDBC options to read ids from ``min_id`` to ``max_id`` (inclusive) in parallel."""
        columns = ", ".join(CORE[entity].columns)
        predicate = f"{entity.id_column} BETWEEN {min_id:d} AND {max_id:d}"
        return {
            "dbtable": f"(SELECT {columns} FROM {SOURCE_SCHEMA}.{entity.name} WHERE {predicate}) AS new_rows",
            "partitionColumn": entity.id_column,
            "lowerBound": str(min_id),
            "upperBound": str(max_id),
            "numPartitions": str(
                min(
                    self.max_connections,
                    (max_id - min_id) // self.ids_per_connection + 1,
                )
            ),
        }

    def load(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        jdbc_options = {
            "url": self.url,
            "fetchsize": "10000",
            **self.options,
            **options,
        }
        return spark.read.format("jdbc").options(**jdbc_options).load()
