"""Builders for small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Maps each language to its function words and the syllables used to generate all other words.
LANGUAGES = {
    "aa": (
        "the of and to is in".split(),
        "th er on an re he ed nd ha at ing ble sh wh ly".split(),
    ),
    "bb": (
        "der die und zu ist ein".split(),
        "sch ung ei ch ver keit tz ü ö ä pf ge be au ß".split(),
    ),
    "cc": (
        "el la que de los y".split(),
        "ción ado ll rr ñ os as ue ja ga ez mi ó í co".split(),
    ),
}

_COLUMN_TYPES = {
    **dict.fromkeys(("doc_id", "item_id", "page_id", "n_chars"), pa.int64()),
    "quality": pa.int32(),
}


def words(seed: int, num_words: int, language: str = "aa") -> list[str]:
    rng, (function_words, syllables) = Random(seed), LANGUAGES[language]
    return [
        (
            rng.choice(function_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` words of text, grouped into twelve-word sentences."""
    tokens = words(seed, num_words, language)
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def table(**columns: Iterable) -> pa.Table:
    """Build an Arrow table with integer id, count and quality columns; all other columns are strings."""
    return pa.table(
        {
            name: pa.array(list(values), _COLUMN_TYPES.get(name, pa.string()))
            for name, values in columns.items()
        }
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Iterable
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0, unless ``doc_id`` is given."""
    return spark.createDataFrame(
        table(**{"doc_id": range(len(texts)), "text": texts, **columns})
    )


def write_corpus(data_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by ``doc_id``, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
