"""Word-based language identification with backoff to character n-grams.

A word in the vocabulary of any language is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its longest known character n-grams (the HeLI method: Jauhiainen, Lindén
and Jauhiainen, 2016). The prediction is the language with the highest total over all words of the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import (
    map_text_batches,
    slice_batch,
    iter_text_slices,
    with_text_bytes,
)
from fleetlens.llm.training import sample_labelled_documents
from fleetlens.llm.words import (
    BLOCK_CHARACTERS,
    WordSplitter,
    to_code_points,
    positions_in,
)
from fleetlens.sources.scratch import staged

UNDETERMINED = "und"
WORD_CHARACTER = r"[\p{L}\p{M}]"
# Backoff order: whole words first, then n-grams by decreasing length.
WHOLE_WORD = 0
BACKOFF = (WHOLE_WORD, 5, 4, 3, 2, 1)
# Smoothing frequency for a feature that does not occur in a language's training data.
UNSEEN_FREQUENCY = 1e-8


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending training word count, and a table of (length, feature, lang, frequency)."""

    languages: list[str]
    frequencies: pa.Table


def train(documents: DataFrame, max_documents: int = 20_000) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a language-balanced sample of at most ``max_documents`` documents.

    Documents with a null ``doc_id`` or ``lang``, conflicting languages for one id, or no words are ignored.
    Counts are aggregated in Spark, and the model includes every word and n-gram of the full sampled texts.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_labelled_documents(documents, labels, max_documents, balanced=True)
    schema = "length int, feature string, lang string, n long"
    word_counts = _summed(
        with_text_bytes(sample, ["label"]).mapInArrow(_count_words, schema)
    )
    counts = staged(_summed(word_counts.mapInArrow(_count_features, schema)))
    totals = staged(counts.groupBy("length", "lang").agg(F.sum("n").alias("total")))
    frequency = (F.col("n") / F.col("total")).cast("float").alias("frequency")
    entries = counts.join(totals, ["length", "lang"]).select(
        F.col("length").cast("byte"), "feature", "lang", frequency
    )
    by_size = (
        totals.filter(F.col("length") == WHOLE_WORD)
        .orderBy(F.desc("total"), "lang")
        .limit(max_documents)
    )
    return LanguageModel([row["lang"] for row in by_size.collect()], entries.toArrow())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of ``text``, returning ``doc_id``, ``lang_pred`` and its posterior probability ``score``.

    A text that is null or has no letters gets 'und' with score 0, as does every text if the model has no
    languages. Ties are broken by most training text, then by ascending language name. Texts are never
    truncated. Each input row produces one output row, so empty input gives empty output. Other columns are
    ignored and no shuffle is needed.
    """
    weights = _FeatureWeights(model)
    return map_text_batches(
        documents, lambda: _Scorer(weights).score, "lang_pred string, score double"
    )


class _FeatureWeights:
    """The model as sent to tasks: one index over features of all lengths, with sparse weights per language."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self.feature_count = 0
        self.known: dict[int, tuple[pa.Array, int]] = {}
        entries = model.frequencies
        feature_ids = np.zeros(len(entries), np.int32)
        for length in BACKOFF:
            mask = entries["length"].to_numpy() == length
            encoded = (
                entries["feature"].filter(mask).combine_chunks().dictionary_encode()
            )
            self.known[length] = encoded.dictionary, self.feature_count
            feature_ids[mask] = self.feature_count + encoded.indices.to_numpy()
            self.feature_count += len(encoded.dictionary)
        weights = np.maximum(
            np.log(entries["frequency"].to_numpy()) - math.log(UNSEEN_FREQUENCY), 0
        )
        lang_ids = positions_in(entries["lang"], pa.array(model.languages, pa.string()))
        self.by_language = [
            (feature_ids[lang_ids == i], weights[lang_ids == i])
            for i in range(len(model.languages))
        ]


class _Scorer:
    def __init__(self, weights: _FeatureWeights):
        self._gains = weights
        self._languages = weights.languages
        self._splitter = WordSplitter(WORD_CHARACTER)
        self._letter = regex.compile(r"\p{L}")

    def score(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        if not self._languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        log_likelihoods = self._log_likelihoods(texts)
        posterior = 1 / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(
            axis=0
        )
        has_letter = np.array([self._letter.search(text) is not None for text in texts])
        predictions = np.array(self._languages, object)[log_likelihoods.argmax(axis=0)]
        return (
            np.where(has_letter, predictions, UNDETERMINED).tolist(),
            posterior * has_letter,
        )

    def _log_likelihoods(self, texts: list[str]) -> np.ndarray:
        """Return log-likelihoods of shape (languages, texts), relative to a baseline where all features are unseen."""
        words = self._splitter.split(texts)
        word_ids, feature_ids = self._back_off(words.vocabulary)
        features_per_word = np.maximum(
            np.bincount(word_ids, minlength=len(words.vocabulary)), 1
        )
        totals = []
        for lang_feature_ids, lang_weights in self._gains.by_language:
            weights = np.zeros(self._gains.feature_count)
            weights[lang_feature_ids] = lang_weights
            word_scores = (
                np.bincount(word_ids, weights[feature_ids], len(words.vocabulary))
                / features_per_word
            )
            totals.append(np.bincount(words.owner, word_scores[words.code], len(texts)))
        return np.array(totals)

    def _back_off(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return paired word and feature ids, using the first backoff level at which each word has known features."""
        pairs = [np.zeros((2, 0), np.int32)]
        unscored = np.ones(len(vocabulary), bool)
        for length in BACKOFF:
            known_features, offset = self._gains.known[length]
            pending = np.flatnonzero(unscored)
            for word_idx, features in _features(vocabulary.take(pending), length):
                indices = _positions_in_large_array(features, known_features)
                pairs.append(
                    np.array(
                        [
                            pending[word_idx[indices >= 0]],
                            offset + indices[indices >= 0],
                        ],
                        np.int32,
                    )
                )
                unscored[pairs[-1][0]] = False
        return tuple(np.concatenate(pairs, axis=1))


def _positions_in_large_array(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Like ``positions_in``, but build the hash table on ``values`` because ``vocabulary`` is much larger."""
    encoded = values.dictionary_encode()
    matches = positions_in(vocabulary, encoded.dictionary)
    positions = np.full(len(encoded.dictionary), -1, np.int32)
    positions[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return positions[encoded.indices.to_numpy()]


def _features(words: pa.Array, length: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield blocks of (word indices, features) for one feature length. Spaces mark word boundaries in n-grams."""
    if length == WHOLE_WORD:
        yield np.arange(len(words)), words
        return
    padded = f" {'  '.join(words.to_pylist())} "
    word_idx = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy() + 2
    )
    for start in range(0, len(word_idx) - length + 1, 4 * BLOCK_CHARACTERS):
        block = slice(start, start + 4 * BLOCK_CHARACTERS + length - 1)
        idx_windows = sliding_window_view(word_idx[block], length)
        within_word = idx_windows[:, 0] == idx_windows[:, -1]
        ngrams = sliding_window_view(to_code_points(padded[block]), length)[within_word]
        yield idx_windows[within_word, 0], pa.array(
            ngrams.view(f"<U{length}").ravel(), pa.string()
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splitter = WordSplitter(WORD_CHARACTER)
    for batch, texts in iter_text_slices(batches):
        words = splitter.split(texts)
        labels = batch["label"].dictionary_encode()
        label_count = len(labels.dictionary)
        pair_keys = (
            words.code.astype(np.int64) * label_count
            + labels.indices.to_numpy()[words.owner]
        )
        pair_keys, n = np.unique(pair_keys, return_counts=True)
        word_ids, label_ids = np.divmod(pair_keys, label_count)
        yield from _build_count_batches(
            WHOLE_WORD,
            words.vocabulary.take(word_ids),
            labels.dictionary.take(label_ids),
            n,
        )


def _count_features(word_counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in word_counts:
        for words in slice_batch(batch, pc.binary_length(batch["feature"])):
            for length in BACKOFF:
                for word_idx, features in _features(words["feature"], length):
                    counts = pa.table(
                        words.select(["lang", "n"]).take(word_idx)
                    ).append_column("feature", features)
                    sums = counts.group_by(
                        ["feature", "lang"], use_threads=False
                    ).aggregate([("n", "sum")])
                    yield from _build_count_batches(
                        length, sums["feature"], sums["lang"], sums["n_sum"]
                    )


def _build_count_batches(
    length: int, features, languages, counts
) -> list[pa.RecordBatch]:
    lengths = np.full(len(features), length, np.int32)
    return pa.table(
        {"length": lengths, "feature": features, "lang": languages, "n": counts}
    ).to_batches()


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("length", "feature", "lang").agg(F.sum("n").alias("n"))
