"""Column, join and UDF helpers for adding an operator's results to its input DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

UDF_CHUNK_BYTES = 2 << 20


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Build a join key that handles null and duplicate IDs. Rows share a key only if ID and text both match."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(encode_utf8()).alias("text_hash")
    ).alias("document")


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a column."""
    temp_col = make_temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` to the documents. It must have at most one row per ``document`` key."""
    left_key = make_temp_column_name()
    right_key = make_temp_column_name()
    results = results.withColumnRenamed("document", right_key)
    keyed_documents = documents.withColumn(left_key, document_key()).drop(
        *results.columns
    )
    return keyed_documents.join(results, F.col(left_key) == F.col(right_key), how).drop(
        left_key, right_key
    )


def join_texts(keyed_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each document's ``text``, as bytes, to rows with unique ``document`` keys."""
    texts = documents.select(document_key(), encode_utf8().alias("text"))
    # The key comes from the left side and needs no cast, so deduplication reuses the join's partitioning.
    return keyed_rows.join(texts, "document").dropDuplicates(["document"])


def batch_udf(
    function: Callable[..., Iterable], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes a list per argument and returns one result per row.

    Batches are chunked by the byte size of the first argument, so only a few megabytes of
    text are materialized as Python objects at a time.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                list(function(*(column[chunk].to_pylist() for column in columns))),
                arrow_type,
            )
            for chunk in pieces(columns[0])
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Spark does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def row_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create a :func:`batch_udf` from a function that processes one row at a time."""
    return batch_udf(lambda *columns: map(function, *columns), result_type)


def pieces(column: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about ``UDF_CHUNK_BYTES`` each."""
    if pa.types.is_binary(column.type):
        row_sizes = pc.binary_length(column).fill_null(0).to_numpy()
    else:
        row_sizes = np.full(len(column), column.nbytes // max(len(column), 1))
    split_points = np.flatnonzero(np.diff(np.cumsum(row_sizes) // UDF_CHUNK_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(column)])
    )
