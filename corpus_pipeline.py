"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the table directory. Its result is
materialized as Parquet in the shared directory and read back, so losing an executor recomputes at most
part of one stage. Every stage except the last preserves its input columns.

Filtering is keyed on ``doc_id``: rows with a null id cannot be identified and are dropped in the first stage, and
duplicate rows are kept or dropped together. Null text is treated as empty, and text is scored and encoded without
truncation. Extra columns pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, exact_dedup, jobs, mixing, quality, simhash
from fleetlens.llm.tables import ensure_min_partitions, read_corpus_table
from fleetlens.sources.scratch import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including empty ones."""
    scores = quality.score(
        ensure_min_partitions(docs), jobs.train_quality_model(docs, sf_dir)
    )
    return _exclude_documents(docs, scores.filter(F.col("predicted") == 0))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    duplicates = exact_dedup.find_exact_duplicates(
        docs, fold_case=True, keep_largest_id=True
    )
    return _exclude_documents(docs, duplicates.filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each cluster."""
    clusters = simhash.near_duplicates(
        ensure_min_partitions(docs), jobs.SHINGLE_WORDS, jobs.SIMHASH_RADIUS
    )
    return _exclude_documents(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated rows keep their ``doc_id``."""
    return mixing.mix(
        docs,
        mixing.compute_source_rates(
            docs, mixing.word_count("text"), jobs.SOURCE_WEIGHTS
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, token count, and digests of the ids and decoded text for each input row."""
    encoded = bpe.encode(
        ensure_min_partitions(docs),
        jobs.load_production_vocabulary(),
        with_decoded=True,
    )
    return encoded.select("doc_id", *bpe.digest_columns(), "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. Staging the ids gives Spark their size, so a small set avoids shuffling the text."""
    valid = docs.dropna(subset="doc_id").alias("docs")
    return valid.join(
        staged(to_drop.select("doc_id")).alias("dropped"),
        F.expr("docs.doc_id = dropped.doc_id"),
        "anti",
    )
