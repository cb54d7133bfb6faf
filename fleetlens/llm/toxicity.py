"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each token is scored by its log-odds of coming from a toxic document, and one linear scan finds all maximal
segments. An extreme value distribution fitted to clean documents gives each segment an E-value: the expected
number of segments scoring at least as high in a clean text of the same length. This avoids penalizing long
documents or diluting short passages within them. The negative log E-values of the significant passages are
summed into the evidence, which logistic regression calibrates to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_text_batches, iter_text_slices, with_text_bytes
from fleetlens.llm.segments import ExtremeValueLaw, Segment, find_maximal_segments
from fleetlens.llm.toxic_lexicon import FOLDS, WORD_CHARACTER, Lexicon, count_tokens
from fleetlens.llm.training import sample_labelled_documents, minimize, sigmoid
from fleetlens.llm.words import Words, WordSplitter
from fleetlens.operators.joins import spread_join
from fleetlens.sources.scratch import staged

PASSAGES_TYPE = (
    "array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)
# Minimum Jaccard similarity and shingle size (in words) for near-duplicate detection.
COPY_SIMILARITY, SHINGLE_WORDS = 0.8, 5


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that models the log-odds of a document being toxic as ``intercept + slope * evidence``."""

    lexicon: Lexicon
    chance: ExtremeValueLaw
    max_expected: float
    intercept: float
    slope: float


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_expected: float = 0.003,
) -> ToxicityModel:
    """Train on at most ``max_documents`` full documents, class-balanced if possible, keeping all predictive tokens.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); other values and conflicting labels for an id are ignored.
    Each cluster of near-duplicates is weighted as one document. A passage is significant if its E-value is at
    most ``max_expected``, which must be below 1. Calibration uses out-of-fold scores: each fold is scored with a
    lexicon built from the other folds. If either class has no examples, the model detects nothing; with no
    labels at all, every score is near 0.
    """
    if not 0 < max_expected < 1:
        raise ValueError("max_expected must lie between 0 and 1")
    labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    sample = staged(
        _with_weights_and_folds(
            sample_labelled_documents(documents, labels, max_documents, balanced=True)
        )
    )
    counts = count_tokens(sample)
    fold_scores = staged(
        _scan_folds(
            sample, [counts.lexicon(without_fold=fold) for fold in range(FOLDS)]
        )
    )

    stats = F.col("tokens"), F.size("scores"), _array_sum(F.col("scores"))
    clean_totals = fold_scores.filter("label = 0").agg(
        *(F.sum(F.col("share") * stat) for stat in stats)
    )
    null_model = ExtremeValueLaw.fitted(*(total or 0 for total in clean_totals.first()))
    significances = F.transform(
        "scores",
        lambda x: null_model.decay * x - F.log(null_model.rate * F.col("tokens")),
    )
    evidence = _array_sum(
        F.filter(significances, lambda x: x >= -math.log(max_expected))
    )
    examples = fold_scores.select(
        evidence.alias("evidence"), "label", F.expr("weight * share AS weight")
    ).toArrow()
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    coefs = _fit_logistic_regression(
        *(column.to_numpy() for column in examples.columns)
    )
    return ToxicityModel(counts.lexicon(), null_model, max_expected, *coefs)


def score(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Score documents for toxicity, returning ``doc_id``, ``score``, ``predicted`` and the significant ``passages``.

    ``score`` ranges from 0 to 1, and ``predicted`` is 1 if it is at least ``threshold``. Each passage has character
    offsets ``start:end``, its summed ``log_odds`` and the ``p_value`` of scoring at least as high in a clean text.
    Only ``text`` is used, and it is never truncated. Texts with no significant passage, including null or empty
    ones, get the model's minimum score. There is one output row per input row, so empty input returns no rows.
    Other columns are ignored and no shuffle is needed.
    """

    def create_scorer():
        splitter = WordSplitter(WORD_CHARACTER)

        def score_batch(texts: list[str]) -> list:
            words = splitter.split(texts)
            evidence = []
            passages = []
            for n_tokens, segments in _scan(words, len(texts), model.lexicon):
                significant_segments = model.chance.significant(
                    segments, n_tokens, model.max_expected
                )
                evidence.append(
                    sum(significance for _, significance in significant_segments)
                )
                passages.append(
                    [
                        _passage(words, seg, significance)
                        for seg, significance in significant_segments
                    ]
                )
            return [
                sigmoid(model.intercept + model.slope * np.array(evidence)),
                passages,
            ]

        return score_batch

    return map_text_batches(
        documents, create_scorer, f"score double, passages {PASSAGES_TYPE}"
    ).select(
        "doc_id",
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "passages",
    )


def _scan(
    words: Words, n_texts: int, lexicon: Lexicon
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield each text's token count and maximal segments, with positions indexing into ``words``."""
    scores = lexicon.scores(words.vocabulary)[words.code]
    all_hits = np.flatnonzero(scores > 0)
    hits_by_text = np.split(
        all_hits, np.searchsorted(words.owner[all_hits], range(1, n_texts))
    )
    for n_tokens, hits in zip(
        np.bincount(words.owner, minlength=n_texts).tolist(), hits_by_text, strict=True
    ):
        yield n_tokens, find_maximal_segments(
            zip(hits.tolist(), scores[hits].tolist(), strict=True), lexicon.drift
        )


def _passage(words: Words, segment: Segment, significance: float) -> tuple:
    return (
        words.start[segment.first],
        words.end[segment.last],
        segment.score,
        -math.expm1(-math.exp(-significance)),
    )


def _with_weights_and_folds(sample: DataFrame) -> DataFrame:
    """Assign each document a deduplication weight (``share``) and a cross-validation ``fold``.

    At full weight, near-duplicates would make all their words appear predictive. Documents are bucketed by label
    and MinHash, and each is compared with its bucket's representative. Near-duplicates join the representative's
    cluster (``family``). Each cluster is assigned to a single fold, and its shares sum to 1.
    """
    hashes = F.transform(
        "words", lambda _, i: F.hash(F.slice("words", i + 1, SHINGLE_WORDS))
    )
    shingles = F.array_distinct(
        F.slice(hashes, 1, F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1)))
    )
    hashed = staged(
        sample.withColumn("words", F.split(F.coalesce("text", F.lit("")), " "))
        .select(
            "label",
            "weight",
            "text",
            F.xxhash64("label", "text").alias("own"),
            shingles.alias("shingles"),
        )
        .withColumn("signature", F.xxhash64("label", F.array_min("shingles")))
    )
    leaders = hashed.groupBy("signature").agg(
        F.min("own").alias("leader"), F.max("own").alias("last")
    )
    leader_shingles = hashed.selectExpr(
        "own AS leader", "shingles AS theirs"
    ).distinct()
    overlap = F.size(F.array_intersect("shingles", "theirs"))
    is_duplicate = F.isnotnull("theirs") & (
        overlap >= COPY_SIMILARITY * (F.size("shingles") + F.size("theirs") - overlap)
    )
    pairs = spread_join(
        hashed,
        leaders.filter("leader < last").join(leader_shingles, "leader"),
        "signature",
        "left",
    )
    cluster_id = F.when(is_duplicate, F.col("leader")).otherwise(F.col("own"))
    clusters = staged(pairs.groupBy("own", cluster_id.alias("family")).count())
    shares = spread_join(
        clusters,
        clusters.groupBy("family").agg((1 / F.sum("count")).alias("share")),
        "family",
    )
    fold = F.pmod("family", F.lit(FOLDS)).cast("int").alias("fold")
    return spread_join(hashed, shares, "own").select(
        "label", "weight", "share", fold, "text"
    )


def _scan_folds(sample: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Compute each document's token count (``tokens``) and segment ``scores`` using the lexicon for its fold."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(WORD_CHARACTER)
        for batch, texts in iter_text_slices(batches):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                indices = np.flatnonzero(folds == fold)
                results = list(
                    _scan(
                        splitter.split([texts[i] for i in indices]),
                        len(indices),
                        lexicons[fold],
                    )
                )
                scores = [
                    [segment.score for segment in segments] for _, segments in results
                ]
                yield (
                    batch.take(indices)
                    .append_column(
                        "tokens",
                        pa.array([n_tokens for n_tokens, _ in results], pa.int64()),
                    )
                    .append_column("scores", pa.array(scores, pa.list_(pa.float64())))
                )

    return with_text_bytes(sample, ["label", "weight", "share", "fold"]).mapInArrow(
        scan_partition,
        "label int, weight double, share double, fold int, tokens long, scores array<double>",
    )


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression, weakly L2-regularized towards a prior with probability 0.5 at evidence 6."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = weights * len(weights) / max(weights.sum(), 1.0)
    prior_coefs = np.array([-6.0, 1.0])
    reg_param = 0.1

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefs
        delta = coefs - prior_coefs
        loss = (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + reg_param * (delta @ delta) / 2
        )
        return (
            loss,
            features.T @ (weights * (sigmoid(log_odds) - labels)) + reg_param * delta,
        )

    intercept, slope = minimize(loss_and_gradient, prior_coefs, tolerance=1e-9)
    return float(intercept), max(float(slope), 0.0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
