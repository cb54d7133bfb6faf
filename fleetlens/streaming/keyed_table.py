"""A merge-on-read Parquet table that supports streaming upserts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions.text import is_true
from fleetlens.functions.times import DAY, period_number
from fleetlens.operators.ranking import top_n_per_key
from fleetlens.sources import folders
from fleetlens.sources.versions import iter_complete_versions, new_version

WHOLE = "table.parquet"
CHANGES = "changes.parquet"
BATCH_MARKER = "_BATCH_"
# Records the base version of a compacted delta layer; all versions between the two are superseded.
BASE_MARKER = "_BASE_"
DELETED_COLUMN = "_deleted"
WEEK_COLUMN = "week"
# A layer is compacted only if its size is at most this multiple of the combined size of all newer layers.
MERGE_RATIO = 2


def week_partition(timestamp: Column | str) -> Column:
    """Return the week number used as the partition value for a timestamp."""
    return period_number(timestamp, 7 * DAY)


@dataclass
class KeyedTable:
    """A table with one row per key, updated by the micro-batches of a single stream.

    An incoming row replaces the existing row with the same key, or deletes it if ``_deleted`` is true.
    If ``newest_by`` is set, the row with the highest values in those columns is kept regardless of arrival order.
    If ``timed_by`` names a key column, rows are partitioned by its ``week``, so reads that filter on
    ``week`` benefit from partition pruning.

    Each batch is committed as an atomic version (see ``sources.versions``) containing only its own rows, so write
    cost scales with batch size rather than table size. Reads merge these delta layers with the latest full
    snapshot. Once ``compact_after`` deltas have accumulated, they are compacted into one. Compaction skips any
    layer, including the snapshot, that is much larger than the newer layers, which keeps write amplification
    logarithmic. Versions written by this instance are deleted one compaction after they are superseded, by which
    time their readers should have finished.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    timed_by: str | None = None
    compact_after: int = 16
    _written: set[str] = field(default_factory=set, init=False)

    def read(
        self,
        spark: SparkSession,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows. ``narrow`` filters each layer by key before merging, to avoid a full shuffle."""
        return self._without_deleted(
            self._merged(spark, self._layer_paths(spark), narrow)
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. A replay of the last batch is skipped without being read."""
        spark = batch_df.sparkSession
        if str(batch_id) == self._last_batch(spark):
            return
        existing = self._layer_paths(spark)
        layers = [
            self._add_layer(
                batch_df, CHANGES if existing else WHOLE, {BATCH_MARKER: batch_id}
            ),
            *existing,
        ]
        if len(existing) >= self.compact_after:
            self._compact(
                spark,
                layers,
                _count_layers_to_merge(
                    [folders.size(spark, layer) for layer in layers]
                ),
            )

    def compact(self, spark: SparkSession) -> str:
        """Compact all layers into a plain Parquet snapshot that any tool can read, and return its path."""
        layers = self._layer_paths(spark)
        return self._compact(spark, layers, len(layers))

    def _compact(self, spark: SparkSession, layers: list[str], count: int) -> str:
        """Merge the newest ``count`` layers. Tombstones are retained as long as an older layer remains."""
        superseded = self._written - set(map(dirname, layers))
        merged_df = self._merged(spark, layers[:count]).sortWithinPartitions(*self.keys)
        markers = {BATCH_MARKER: self._last_batch(spark)}
        if count < len(layers):
            merged_path = self._add_layer(
                merged_df,
                CHANGES,
                markers | {BASE_MARKER: basename(dirname(layers[count]))},
            )
        else:
            merged_path = self._add_layer(
                self._without_deleted(merged_df), WHOLE, markers
            )
        for version_dir in superseded:
            folders.remove(spark, version_dir)
        self._written -= superseded
        return merged_path

    def _merged(
        self,
        spark: SparkSession,
        paths: list[str],
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row or tombstone for each key across the given layers."""
        reader = spark.read.schema(
            StructType([*self.schema])
            .add(DELETED_COLUMN, "boolean")
            .add(WEEK_COLUMN, "long")
        )
        layer_dfs = [reader.parquet(path) for path in paths] or [reader.parquet()]
        if narrow is not None:
            layer_dfs = [narrow(df) for df in layer_dfs]
        indexed_dfs = [
            df.withColumn("_layer", F.lit(index))
            for index, df in enumerate(reversed(layer_dfs))
        ]
        merged_df = reduce(DataFrame.unionByName, indexed_dfs)
        if len(layer_dfs) > 1:
            merged_df = top_n_per_key(
                merged_df, per=self.keys, by=[*self.newest_by, "_layer"]
            )
        return merged_df.select(*self.schema.names, DELETED_COLUMN)

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        return df.filter(~is_true(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def _add_layer(self, df: DataFrame, name: str, markers: dict[str, object]) -> str:
        spark = df.sparkSession
        with new_version(spark, self.path) as version_dir:
            if self.timed_by:
                df.withColumn(
                    WEEK_COLUMN, week_partition(self.timed_by)
                ).write.partitionBy(WEEK_COLUMN).parquet(f"{version_dir}/{name}")
            else:
                df.write.parquet(f"{version_dir}/{name}")
            for marker, value in markers.items():
                if value is not None:
                    folders.create_file(spark, f"{version_dir}/{marker}{value}")
        self._written.add(version_dir)
        return f"{version_dir}/{name}"

    def _layer_paths(self, spark: SparkSession) -> list[str]:
        """Return the paths of the active delta layers, newest first, followed by the latest full snapshot."""
        paths, base_version = [], None
        for version_dir in iter_complete_versions(spark, self.path):
            if base_version not in (None, basename(version_dir)):
                continue
            if folders.exists(spark, f"{version_dir}/{WHOLE}"):
                return [*paths, f"{version_dir}/{WHOLE}"]
            paths.append(f"{version_dir}/{CHANGES}")
            base_version = _read_marker(spark, version_dir, BASE_MARKER)
        if paths:
            raise FileNotFoundError(
                f"{self.path} has changes but not the table that they apply to"
            )
        return paths

    def _last_batch(self, spark: SparkSession) -> str | None:
        batch_ids = (
            _read_marker(spark, path, BATCH_MARKER)
            for path in iter_complete_versions(spark, self.path)
        )
        return next(filter(None, batch_ids), None)


def _count_layers_to_merge(sizes: list[int]) -> int:
    """Given sizes newest first, count layers through the oldest that satisfies ``MERGE_RATIO`` (at least two)."""
    candidate_counts = (
        i + 1 for i, size in enumerate(sizes) if size <= MERGE_RATIO * sum(sizes[:i])
    )
    return max([2, *candidate_counts])


def _read_marker(spark: SparkSession, version_dir: str, marker: str) -> str | None:
    """Return the value encoded in the name of a version's marker file, or None if the marker is absent."""
    return next(
        (
            name.removeprefix(marker)
            for name in folders.list_entry_names(spark, version_dir)
            if name.startswith(marker)
        ),
        None,
    )
