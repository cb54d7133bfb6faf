"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard contains the documents whose id hashes start with its prefix. All documents start in the root bucket
(empty prefix), and a bucket splits on the next bit only if it exceeds the size limit. As a result, shard
assignment depends only on the id and the directory, every shard is a random sample, and adding documents
reassigns existing ones only in the shards that split.

A bucket id is a leading 1 bit followed by the prefix: the root is 1, and ``n`` splits into ``2n`` and ``2n + 1``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import spread_join
from fleetlens.sources.scratch import StagedTable, store_and_count
from fleetlens.sources.versions import new_version

HASH_BITS = 62
# Number of prefix bits resolved in each pass over the document sizes.
BITS_PER_PASS = 12
# Broadcast the directory if it has at most this many shards (eight bytes each).
MAX_BROADCAST_SHARDS = 2_000_000


@dataclass(frozen=True)
class Directory:
    """Extendible hashing directory.

    ``shards`` has the columns ``shard``, ``prefix``, ``depth``, ``n_documents``, ``n_bytes`` and ``oversized``.
    """

    shards: DataFrame
    shards_by_depth: dict[int, int]
    seed: int


def text_bytes() -> Column:
    """Return the size counted towards the shard limit: the UTF-8 byte length of ``text``, or 0 if null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def build_directory(documents: DataFrame, max_bytes: int, seed: int = 0) -> Directory:
    """Split buckets until each holds at most ``max_bytes`` of text. Empty buckets are omitted.

    Rows with the same ``doc_id``, including null, always share a shard. If they alone exceed the limit (e.g. a
    very long document), they get a dedicated shard flagged as ``oversized``. The text is read once and only
    aggregates are shuffled. Empty input produces an empty directory.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    spark = documents.sparkSession
    entries = StagedTable(spark).add(
        documents.select(_hash_path("doc_id", seed), text_bytes().alias("n_bytes"))
    )
    table, min_depth = StagedTable(spark), 0
    while True:
        max_depth = min(min_depth + BITS_PER_PASS, HASH_BITS)
        is_pending = F.col("splits") & (F.col("depth") == max_depth)
        buckets, n_pending = store_and_count(
            table.add, _buckets(entries, min_depth, max_depth, max_bytes), is_pending
        )
        if not n_pending:
            break
        entries = entries.withColumn("shard", _bucket(str(max_depth)))
        entries = spread_join(entries, buckets.filter(is_pending), "shard", "semi")
        min_depth = max_depth + 1
    prefix = F.substring(F.bin("shard"), 2, HASH_BITS)
    oversized = F.col("n_bytes") > max_bytes
    shards = buckets.filter(~F.col("splits")).select(
        "shard",
        prefix.alias("prefix"),
        "depth",
        "n_documents",
        "n_bytes",
        oversized.alias("oversized"),
    )
    return Directory(shards, dict(shards.groupBy("depth").count().collect()), seed)


def assign_shards(
    documents: DataFrame,
    directory: Directory,
    max_broadcast: int = MAX_BROADCAST_SHARDS,
) -> DataFrame:
    """Add or replace the ``shard`` column on the documents that ``directory`` was built from.

    Hash prefixes are looked up only at the few depths in use. If the directory is too large to broadcast,
    it is joined to the distinct hashes first, to avoid shuffling the text once per depth.
    """
    hashed = documents.drop("shard").select(
        F.struct("*").alias("document"), _hash_path("doc_id", directory.seed)
    )
    prefixes = F.explode(
        F.array(*(_bucket(str(depth)) for depth in directory.shards_by_depth or [0]))
    )
    shards = directory.shards.select("shard")
    if sum(directory.shards_by_depth.values()) <= max_broadcast:
        assigned = hashed.withColumn("shard", prefixes).join(
            F.broadcast(shards), "shard"
        )
    else:
        shard_lookup = (
            hashed.select("path")
            .distinct()
            .withColumn("shard", prefixes)
            .join(shards, "shard")
        )
        assigned = spread_join(hashed, shard_lookup, "path")
    return assigned.select("document.*", "shard")


def write_shards(documents: DataFrame, directory: Directory, output: str) -> DataFrame:
    """Write a new version of ``output`` and return the documents read back from it.

    The version contains ``directory.parquet`` and, under ``shards.parquet``, one file per shard sorted by hash.
    """
    spark = documents.sparkSession
    assigned = assign_shards(documents, directory)
    sorted_docs = assigned.repartition("shard").sortWithinPartitions(
        "shard", _hash_path("doc_id", directory.seed)
    )
    with new_version(spark, output) as version_dir:
        sorted_docs.write.partitionBy("shard").parquet(
            f"{version_dir}/shards.parquet", compression="zstd"
        )
        directory.shards.write.parquet(f"{version_dir}/directory.parquet")
    return spark.read.schema(assigned.schema).parquet(f"{version_dir}/shards.parquet")


def _buckets(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate buckets from ``min_depth`` to ``max_depth``, keeping the root and those whose parent splits."""
    agg_funcs = {
        "n_documents": F.sum,
        "n_bytes": F.sum,
        "path": F.min,
        "last_path": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    buckets = (
        entries.withColumns({"n_documents": F.lit(1), "last_path": F.col("path")})
        .groupBy(_bucket(str(max_depth)))
        .agg(*agg_exprs)
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))))
        .groupBy(_bucket("depth").alias("shard"), "depth")
        .agg(*agg_exprs)
    )

    def should_split(get_stat) -> Column:
        return (get_stat("n_bytes") > max_bytes) & (
            get_stat("path") < get_stat("last_path")
        )

    parent_window = Window.partitionBy(F.shiftright("shard", 1))
    exists = (F.col("depth") == 0) | should_split(
        lambda name: agg_funcs[name](name).over(parent_window)
    )
    return (
        buckets.withColumns({"splits": should_split(F.col), "exists": exists})
        .filter(F.col("exists"))
        .drop("exists")
    )


def _hash_path(id_column: str, seed: int) -> Column:
    """Return the bucket id at full depth: a leading 1 bit followed by the hash."""
    hashed = F.shiftrightunsigned(
        F.xxhash64(F.lit("shard"), F.lit(seed), id_column), 64 - HASH_BITS
    )
    return hashed.bitwiseOR(1 << HASH_BITS).alias("path")


def _bucket(depth_expr: str) -> Column:
    return F.expr(f"shiftright(path, {HASH_BITS} - {depth_expr})")
