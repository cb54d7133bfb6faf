"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ne", "dal", "pi", "or", "es")
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "ids",
        "node",
        "rank",
        "copies",
        "size",
        "rate",
        "path",
        "document",
        "weight",
    ),
    *("place", "kind", "kept", "count", "fold", "a.b"),
)


def prose(seed: int, words: int = 80, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate synthetic text from random syllables, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(5, 14))
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        )
        parts += [sentence.capitalize(), rng.choice([". ", ". ", ".\n"])]
        words -= length
    return "".join(parts).strip()


def document_table(
    texts: Sequence[str | None], ids: Sequence[int | None] | None = None, **others
) -> pa.Table:
    """Build an Arrow table of documents, with ``others`` as extra string columns. IDs default to 0, 1, 2, etc."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **others}.items()
    }
    return pa.table({"doc_id": doc_ids, **columns})


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids=None, **others
) -> DataFrame:
    """Return ``document_table`` as a DataFrame of up to three partitions, with columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(document_table(texts, ids, **others)).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def labels(spark: SparkSession, name: str, values: Sequence[int | None]) -> DataFrame:
    """Build a DataFrame with one label per document, using sequential IDs starting at 0."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(values)), pa.int64()),
            name: pa.array(values, pa.int32()),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def write_corpus(directory: Path, **tables: pa.Table) -> str:
    """Write each table to ``<directory>/<name>.parquet``, as the jobs expect, and return the directory."""
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    records = df.toArrow().to_pylist()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def reference_connected_components(
    ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum ID in its connected component (naive reference implementation)."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
