import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import jobs, sharding
from fleetlens.sources.versions import current_version
from tests.llm.corpora import collect_by_id, documents
from tests.support import assert_same_rows, rows, read_stored_rows


def reference_shards(
    entries: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    """Shard (hash bits, byte size) entries by recursively splitting oversized buckets on the next hash bit."""
    bucket = [entry for entry in entries if entry[0].startswith(prefix)]
    size = sum(size for _, size in bucket)
    if size > max_bytes and len({bits for bits, _ in bucket}) > 1:
        return reference_shards(bucket, max_bytes, prefix + "0") + reference_shards(
            bucket, max_bytes, prefix + "1"
        )
    return (
        [
            (
                int("1" + prefix, 2),
                prefix,
                len(prefix),
                len(bucket),
                size,
                size > max_bytes,
            )
        ]
        if bucket
        else []
    )


@pytest.mark.parametrize("bits_per_pass", [4, sharding.BITS_PER_PASS])
def test_only_oversized_buckets_split(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    rng = random.Random(1)
    texts = [
        *("é" * rng.randint(0, 100) for _ in range(600)),
        None,
        "x" * 10**6,
        "y" * 3000,
        *["z" * 1600] * 4,
    ]
    corpus = documents(spark, texts, [*range(603), 700, 700, None, None]).withColumn(
        "shard", F.lit("old")
    )
    hashes = rows(
        corpus.selectExpr(
            "xxhash64('shard', 0, doc_id)", "coalesce(octet_length(text), 0)"
        )
    )
    expected = sorted(
        reference_shards(
            [(f"{value % 2**64:064b}", size) for value, size in hashes], 3000
        )
    )
    directory = sharding.build_directory(corpus, 3000)
    assert rows(directory.shards) == expected
    assert sorted(size for *_, size, oversized in expected if oversized) == [
        3200,
        3200,
        10**6,
    ]

    assigned_df = sharding.assign_shards(corpus, directory)
    assert_same_rows(assigned_df.drop("shard"), corpus.drop("shard"))
    assert_same_rows(
        assigned_df, sharding.assign_shards(corpus, directory, max_broadcast=0)
    )
    totals_df = assigned_df.groupBy("shard").agg(
        F.count("*"), F.sum(sharding.text_bytes())
    )
    assert rows(totals_df) == [
        (shard, count, size) for shard, _, _, count, size, _ in expected
    ]


def test_small_and_empty_tables(spark, tmp_path):
    corpus = documents(spark, ["a", None])
    written_df = sharding.write_shards(
        corpus, sharding.build_directory(corpus, 10), str(tmp_path)
    )
    assert_same_rows(written_df, corpus.withColumn("shard", F.lit(1)))
    directory = sharding.build_directory(corpus.limit(0), 10)
    assert not rows(directory.shards) and not rows(
        sharding.write_shards(corpus.limit(0), directory, str(tmp_path))
    )


def test_job_writes_every_document_once_into_one_file_per_shard(
    spark, small_fleet, tmp_path
):
    actual = collect_by_id(
        jobs.document_shards(spark, small_fleet, str(tmp_path), max_bytes=150_000)
    )
    files = list(
        Path(current_version(spark, f"{tmp_path}/document_shards")).glob(
            "shards.parquet/*/*.parquet"
        )
    )
    assert Counter(file.parent.name for file in files) == Counter(
        {f"shard={row['shard']}" for row in actual.values()}
    )
    written_rows = []
    for file in files:
        shard_rows = pq.ParquetFile(file).read().to_pylist()
        size = sum(len((document["text"] or "").encode()) for document in shard_rows)
        assert size <= 150_000 and {
            actual[document["doc_id"]]["shard_bytes"] for document in shard_rows
        } == {size}
        written_rows += shard_rows
    assert sorted(written_rows, key=str) == sorted(
        read_stored_rows(small_fleet, "documents"), key=str
    )
