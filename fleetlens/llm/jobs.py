"""Corpus jobs, each of which applies one operator with production settings to a directory of tables."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    bpe,
    chat_formatting,
    collocations,
    embedding_dedup,
    exact_dedup,
    language_id,
    mixing,
    prefix_trie,
    quality,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from fleetlens.llm.bpe_vocabulary import Vocabulary, load_vocabulary
from fleetlens.llm.tables import ensure_min_partitions, read_corpus_table
from fleetlens.llm.training import in_fold
from fleetlens.sources.scratch import output_folder, staged
from fleetlens.sources.tables import DataDir

TOKENIZER_FILE = "word_bpe_49k.json"
# (held-out fold, number of folds) per classifier. The fold is excluded from training so accuracy can be measured.
LANGUAGE_HOLD_OUT = (2, 4)
QUALITY_HOLD_OUT = (1, 3)
TOXICITY_HOLD_OUT = (2, 4)
SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE_WORDS = 4
SIMHASH_RADIUS = 4
SHARD_BYTES = 16 << 20


def load_production_vocabulary(tokenizer_path: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    if tokenizer_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return load_vocabulary(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_quality_model(
    documents: DataFrame, data_dir: DataDir
) -> quality.QualityModel:
    """Train the quality model on the documents and their labels, excluding held-out labels."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return quality.train(documents, labels.filter(~in_fold(*QUALITY_HOLD_OUT)))


def compute_mixing_rates(
    doc_sizes: DataFrame, weights: mixing.Weights = SOURCE_WEIGHTS, seed: int = 0
) -> DataFrame:
    """Compute each source's target, sampling rate and best seed from staged ``doc_id``, ``source``, ``size`` rows."""
    return mixing.with_closest_seeds(
        mixing.compute_source_rates(doc_sizes, F.col("size"), weights),
        doc_sizes,
        F.col("size"),
        seed,
    )


def token_digests(
    spark: SparkSession, data_dir: DataDir, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count with digests of the ids and the decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        ensure_min_partitions(documents),
        load_production_vocabulary(tokenizer_path),
        with_decoded=True,
    )
    return encoded.select("doc_id", *bpe.digest_columns())


def document_languages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Train a language classifier on the training folds and predict the language of every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions = language_id.identify(
        ensure_min_partitions(documents), language_id.train(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: DataDir, min_cosine: float = 0.93
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, and mark one per group as kept."""
    return embedding_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine
    )


def source_mix(
    spark: SparkSession,
    data_dir: DataDir,
    weights: mixing.Weights = SOURCE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Sample sources according to their weights, and report the number of words sampled from each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    size = mixing.word_count("text").alias("size")
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = staged(documents.select("doc_id", "source", size, row_id))
    rates = compute_mixing_rates(doc_sizes, weights, seed)
    mixed = mixing.mix(doc_sizes, rates)
    sampled_totals = mixed.groupBy("row").agg(
        F.sum("size").alias("taken"), F.count("*").alias("copies")
    )
    return (
        doc_sizes.join(
            rates.withColumnRenamed("source", "rated_source"),
            F.expr("source <=> rated_source"),
        )
        .join(sampled_totals, "row", "left")
        .fillna(0, ["taken", "copies"])
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "rate",
            "copies",
        )
    )


def quality_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Train a line-level quality model on labels from the training folds, and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = quality.score(
        ensure_min_partitions(documents), train_quality_model(documents, data_dir)
    )
    return scores.select(
        "doc_id",
        in_fold(*QUALITY_HOLD_OUT).alias("held_out"),
        "score",
        "predicted",
        "bad_lines",
    )


def exact_duplicates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id in each group as kept."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return exact_dedup.find_exact_duplicates(
        documents, fold_case=True, keep_largest_id=True
    )


def document_shards(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write documents to size-limited shards in ``document_shards``, and report each document's shard."""
    documents = read_corpus_table(spark, data_dir, "documents")
    directory = sharding.build_directory(documents, max_bytes)
    written = sharding.write_shards(
        documents, directory, output_folder(spark, output_dir, "document_shards")
    )
    shards = directory.shards.withColumnsRenamed(
        {"n_documents": "shard_documents", "n_bytes": "shard_bytes"}
    )
    assignments = written.select(
        "doc_id", sharding.text_bytes().alias("n_bytes"), "shard"
    ).join(shards, "shard")
    return assignments.select("doc_id", "n_bytes", *shards.columns)


def toxicity_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Train a toxicity model on labels from the training folds, and report each document's score and toxic passages."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_HOLD_OUT)
    model = toxicity.train(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = toxicity.score(ensure_min_partitions(documents), model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )


def simhash_duplicates(
    spark: SparkSession,
    data_dir: DataDir,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = SIMHASH_RADIUS,
) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within Hamming distance ``radius``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicates(
        ensure_min_partitions(documents), shingle_words, radius
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_records(
    spark: SparkSession, data_dir: DataDir, tools: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """Link, order and validate each conversation's messages and tool calls, and serialize it as canonical JSON."""
    return chat_formatting.format_chats(
        read_corpus_table(spark, data_dir, "conversations"), tools
    )


def shared_prefixes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every turn-level conversation prefix and how much text sharing it would save."""
    return build_trie_report(
        prefix_trie.build_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def build_trie_report(trie: prefix_trie.PrefixTrie) -> DataFrame:
    """Return trie nodes, identified by smallest conversation id and depth, with a digest of conversations ending there."""
    endings_digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias(
        "ends_sha256"
    )
    nodes = trie.nodes.join(
        prefix_trie.compute_ending_digests(trie.endings), "node", "left"
    )
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *prefix_trie.NODE_METRICS, endings_digest
    )


def strongest_phrases(
    spark: SparkSession,
    data_dir: DataDir,
    min_count: int = 30,
    per_language: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by collocation strength.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its lowest-scoring
    split, and ``n`` is the language's total word count.
    """
    phrases = collocations.mine_phrases(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents")),
        min_count,
    )
    return collocations.select_top_phrases(phrases, per_language).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
        "score",
    )


def repeated_passages(
    spark: SparkSession, data_dir: DataDir, min_words: int = 50
) -> DataFrame:
    """Remove passages that occur in an earlier document, and report their spans and a digest of the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_spans(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents")),
        min_words,
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "spans",
    )
