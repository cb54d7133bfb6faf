"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

The CRF uses the features of a line and its two neighbours, and models dependencies between their labels. A
document's score is the length-weighted mean of its lines' forward-backward marginals: the expected fraction of
its characters that are in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_text_batches
from fleetlens.llm.chain_crf import ChainCrf, fit_chain_crf
from fleetlens.llm.line_features import FEATURE_COUNT, LineFeatureExtractor
from fleetlens.llm.training import sample_labelled_documents

# Lower bound on the standard deviation used for scaling, so near-constant features are not over-amplified.
MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features standardized by subtracting ``mean`` and dividing by ``spread``."""

    mean: np.ndarray
    spread: np.ndarray
    field: ChainCrf


def train(
    documents: DataFrame, labels: DataFrame, max_documents: int = 4000
) -> QualityModel:
    """Fit the CRF on all lines of at most ``max_documents`` documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values and ids with conflicting labels are ignored).
    Lines inherit their document's label, so labels never change within a real document. Two of every three documents
    are therefore concatenated in pairs to provide examples of label transitions. Features are computed on executors.
    With no labelled lines, the model predicts 0.5 for every line.
    """
    labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )

    def build_featurizer():
        extractor = LineFeatureExtractor()

        def extract_features(texts: list[str]) -> list:
            lines = extractor.describe(texts)
            features_by_text = np.split(
                lines.features, np.searchsorted(lines.owner, range(1, len(texts)))
            )
            return [[text_features.ravel() for text_features in features_by_text]]

        return extract_features

    sample = sample_labelled_documents(documents, labels, max_documents).withColumn(
        "draw", F.xxhash64("label", "doc_id")
    )
    examples = (
        map_text_batches(
            sample, build_featurizer, "features array<double>", keep=("draw", "label")
        )
        .toArrow()
        .sort_by("draw")
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, FEATURE_COUNT)
    )
    line_counts = pc.list_value_length(examples["features"]).to_numpy() // FEATURE_COUNT
    chain_lengths = np.bincount(2 * np.arange(len(examples)) // 3, line_counts).astype(
        np.int64
    )
    scaling_data = features if len(features) else np.zeros((1, FEATURE_COUNT))
    mean = scaling_data.mean(axis=0)
    scale = np.maximum(scaling_data.std(axis=0), MIN_FEATURE_SCALE)
    line_labels = np.repeat(examples["label"].to_numpy(), line_counts)
    return QualityModel(
        mean,
        scale,
        fit_chain_crf((features - mean) / scale, line_labels, chain_lengths),
    )


def score(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if >= ``threshold``) and ``bad_lines`` (line numbers).

    Scoring uses only ``text``, which is never truncated. Blank lines are skipped, and a null or entirely blank
    text scores 0. Each input row produces one output row, so empty input gives empty output. Other columns are
    ignored and no shuffle is needed.
    """

    def build_scorer():
        extractor = LineFeatureExtractor()

        def score_batch(texts: list[str]) -> list:
            lines = extractor.describe(texts)
            p_good = model.field.marginals(
                (lines.features - model.mean) / model.spread, np.bincount(lines.owner)
            )
            char_counts = np.maximum(
                np.bincount(lines.owner, lines.length, len(texts)), 1
            )
            scores = (
                np.bincount(lines.owner, p_good * lines.length, len(texts))
                / char_counts
            )
            is_bad = p_good < 0.5
            offsets = np.searchsorted(lines.owner[is_bad], range(len(texts) + 1))
            return [scores, pa.ListArray.from_arrays(offsets, lines.number[is_bad])]

        return score_batch

    return map_text_batches(
        documents, build_scorer, "score double, bad_lines array<int>"
    ).select(
        "doc_id",
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "bad_lines",
    )
