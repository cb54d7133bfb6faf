"""Helpers to process documents in Python a few megabytes at a time, regardless of the session's Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 2 << 20
# Several copies of each batch are held off-heap and in Python, which is costly at Spark's default limit of 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000
ROW_BYTES = 100

# Maps a list of texts to output columns with one value per text.
TextStep = Callable[[list[str]], Sequence]


def map_text_batches(
    docs: DataFrame,
    make_transform: Callable[[], TextStep],
    schema_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document: the ``keep`` columns, then the ``schema_ddl`` columns derived from ``text``.

    ``make_transform`` builds the transform once per task. Null text is treated as empty. No shuffle is required.
    """
    derived_schema = DataType.fromDDL(schema_ddl)
    arrow_types = to_arrow_schema(derived_schema).types
    names = [*keep, *derived_schema.names]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = make_transform()
        for passthrough, texts in iter_text_slices(batches):
            derived = [
                _as_array(values, dtype)
                for values, dtype in zip(transform(texts), arrow_types, strict=True)
            ]
            yield pa.record_batch([*passthrough.columns, *derived], names=names)

    return with_text_bytes(docs, keep).mapInArrow(
        process_partition, StructType([*docs.select(*keep).schema, *derived_schema])
    )


def with_text_bytes(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns and ``text`` as non-null binary, as expected by ``iter_text_slices``.

    Also sets the session's Arrow batch byte limit if it is not already configured.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return docs.select(
        *keep,
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("text"),
    )


def iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield (passthrough columns, decoded texts) for each batch slice. Invalid UTF-8 is replaced with U+FFFD."""
    for batch in batches:
        for chunk in slice_batch(batch, pc.binary_length(batch["text"])):
            yield chunk.drop_columns("text"), [
                text.decode(errors="replace") for text in chunk["text"].to_pylist()
            ]


def slice_batch(
    batch: pa.RecordBatch, row_sizes: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into non-empty slices whose ``row_sizes`` total at most ``limit`` plus one row."""
    slice_ids = np.cumsum(row_sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    offsets = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*offsets, len(batch)]):
        yield batch.slice(start, end - start)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples. Intended for rows that are expensive to process."""
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_rows(transform(iter_rows(batches))):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)

    return df.mapInArrow(process_partition, schema_ddl)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples."""
    for batch in batches:
        step = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns),
                strict=True,
            )


def chunk_rows(
    rows: Iterable[tuple], limit: int = SLICE_BYTES
) -> Iterator[list[tuple]]:
    """Group rows into non-empty chunks whose ``bytes`` values total at most ``limit`` bytes plus one row."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if chunk_bytes > limit:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_array(values, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
