"""A data-skipping index for append-only tables, with one Bloom filter of character n-grams per data file.

A file can contain a phrase only if it contains all of the phrase's n-grams, ignoring case. Each n-gram sets three
bits within one 64-bit word (Putze, Sanders and Singler, 2007), and each filter is sized by its file's distinct
n-gram count. Words are stored as table rows, so a search reads only the few it needs from each filter.
Data files are immutable, and unindexed files are never skipped.
"""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.joins import spread_join
from fleetlens.sources import folders
from fleetlens.sources.parameters import literal_table
from fleetlens.sources.scratch import staged

FILES = "_ngrams/files.parquet"
WORDS = "_ngrams/words.parquet"
GRAM_LENGTH = 6
# This load factor gives a false positive rate of about 4% per n-gram.
GRAMS_PER_WORD = 8
# A file is identified by its name and its two parent directories.
NAME_PARTS = 3


def index_new_files(spark: SparkSession, path: str, column: str) -> None:
    """Index a text column in the table's unindexed files. A file is marked indexed only after its filter is written."""
    indexed_files = {
        file_id
        for (file_id,) in _read_indexed_files(spark, path)
        .select("file")
        .toLocalIterator()
    }
    new_paths = [
        file_path
        for file_id, file_path in _list_data_files(spark, path).items()
        if file_id not in indexed_files
    ]
    if not new_paths:
        return
    file_id = F.substring_index("_metadata.file_path", "/", -NAME_PARTS).alias("file")
    df = spark.read.schema(f"{column} STRING").parquet(*new_paths)
    texts_df = staged(df.select(file_id, F.lower(column).alias("text")).distinct())
    ngrams_df = texts_df.select(
        "file", F.explode_outer(_extract_ngrams(F.col("text"))).alias("gram")
    )
    width = (
        F.ceil(F.log2(F.approx_count_distinct("gram") / GRAMS_PER_WORD + 1))
        .cast("int")
        .alias("width")
    )
    files_df = staged(ngrams_df.groupBy("file").agg(width))
    words_df = (
        spread_join(ngrams_df, files_df, "file")
        .groupBy("file", _word())
        .agg(F.bit_or(_ngram_bitmask()).alias("bits"))
    )
    words_df.sortWithinPartitions("word").write.mode("append").parquet(
        f"{path}/{WORDS}"
    )
    files_df.write.mode("append").parquet(f"{path}/{FILES}")


def find_candidate_files(
    spark: SparkSession, path: str, phrases: Sequence[str] | None
) -> list[str] | None:
    """Return the data files that may contain any of the phrases, or None if the index cannot be used."""
    if (
        not phrases
        or min(map(len, phrases)) < GRAM_LENGTH
        or not folders.exists(spark, f"{path}/{FILES}")
    ):
        return None
    files_df = _read_indexed_files(spark, path)
    widths = [width for (width,) in files_df.select("width").distinct().collect()]
    probes_df = staged(
        literal_table(spark, [(phrase.lower(),) for phrase in phrases], "phrase STRING")
        .select("phrase", F.explode(_extract_ngrams(F.col("phrase"))).alias("gram"))
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .groupBy("phrase", "width", _word())
        .agg(F.bit_or(_ngram_bitmask()).alias("wanted"))
    )
    is_probed = F.col("word").isin(
        [word for (word,) in probes_df.select("word").collect()]
    )
    words_df = (
        spark.read.schema("file STRING, word BIGINT, bits BIGINT")
        .parquet(f"{path}/{WORDS}")
        .filter(is_probed)
    )
    hits_df = (
        words_df.distinct()
        .join(probes_df, "word")
        .filter("bits & wanted = wanted")
        .groupBy("file", "phrase", "width")
    )
    candidates_df = hits_df.count().join(
        probes_df.groupBy("phrase", "width").count(),
        ["phrase", "width", "count"],
        "semi",
    )
    pruned_files = {
        file_id
        for (file_id,) in files_df.select("file")
        .join(candidates_df, "file", "anti")
        .toLocalIterator()
    }
    return [
        file_path
        for file_id, file_path in _list_data_files(spark, path).items()
        if file_id not in pruned_files
    ]


def _list_data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each data file's ID to its path, using the file listing that Spark builds to plan a scan."""
    file_uris = spark.read.schema("unused INT").parquet(path).inputFiles()
    return {"/".join(uri.split("/")[-NAME_PARTS:]): unquote(uri) for uri in file_uris}


def _read_indexed_files(spark: SparkSession, path: str) -> DataFrame:
    index_path = f"{path}/{FILES}"
    return spark.read.schema("file STRING, width INT").parquet(
        *[index_path] if folders.exists(spark, index_path) else []
    )


def _extract_ngrams(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{GRAM_LENGTH}}}))."))


def _word() -> Column:
    """Return the word index of ``gram`` in a filter of 2 ** ``width`` words. Each width has a disjoint index range."""
    num_words = F.expr("shiftleft(1L, width)")
    return (num_words + F.pmod(F.xxhash64("gram"), num_words)).alias("word")


def _ngram_bitmask() -> Column:
    bit_positions = (
        f"int(shiftrightunsigned(xxhash64(gram), {shift}) & 63)"
        for shift in (46, 52, 58)
    )
    return reduce(
        Column.bitwiseOR,
        (F.expr(f"shiftleft(1L, {position})") for position in bit_positions),
    )
