"""Exact streaming deduplication that tracks previously seen IDs in compressed bitmaps.

Each stored row covers a range of 65,536 IDs and contains only the non-zero 64-bit words of its bitmap.
Sequential IDs therefore take about one bit each, and sparse IDs at most one word each.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fleetlens.sources.scratch import staged
from fleetlens.streaming.keyed_table import KeyedTable

RANGE_BITS, WORD_BITS = 16, 6
BITMAP_SCHEMA = "id_range BIGINT, words ARRAY<STRUCT<word: INT, bits: BIGINT>>"


class SeenIds:
    """The set of integer ``id_column`` values seen across all batches, persisted in the table at ``path``."""

    def __init__(self, path: str, id_column: str):
        self.table = KeyedTable(
            path, DataType.fromDDL(BITMAP_SCHEMA), keys=["id_range"]
        )
        self._id = F.col(id_column)

    @contextmanager
    def admitting(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the distinct rows with unseen IDs, and commit those IDs if the block exits without an error.

        A batch that fails inside the block therefore yields the same rows when it is replayed.
        """
        bitmap_columns = {
            "id_range": F.shiftright(self._id, RANGE_BITS),
            "word": F.shiftright(
                self._id.bitwiseAND((1 << RANGE_BITS) - 1), WORD_BITS
            ).cast("int"),
            "bit": F.call_function(
                "shiftleft", F.lit(1).cast("long"), self._id.bitwiseAND(63).cast("int")
            ),
        }
        bounds = Observation()
        df = staged(
            batch_df.distinct()
            .withColumns(bitmap_columns)
            .observe(bounds, F.min("id_range"), F.max("id_range"))
        )
        in_bounds = F.col("id_range").between(*map(F.lit, bounds.get.values()))
        batch_ranges = df.select("id_range").distinct()
        stored_bitmaps = self.table.read(
            df.sparkSession,
            lambda layer: layer.filter(in_bounds).join(
                batch_ranges, "id_range", "semi"
            ),
        )
        seen_words = stored_bitmaps.select("id_range", F.inline("words"))

        yield df.join(seen_words, ["id_range", "word"], "left").filter(
            "bit & zeroifnull(bits) = 0"
        ).select(*batch_df.columns)

        merged_words = (
            seen_words.union(df.select(*bitmap_columns))
            .groupBy("id_range", "word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        merged_bitmaps = merged_words.groupBy("id_range").agg(
            F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")
        )
        self.table.upsert(merged_bitmaps, batch_id)
