"""Language-independent features for each line of a text: character composition, length and repetition."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.words import character_classes, lookup_characters

# The last matching class takes precedence. Class 0 is the default: symbols, markup and control characters.
CHARACTER_KINDS = {
    "letter": r"[\p{L}\p{M}]",
    "capital": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "space": r"\s",
    "pause": r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Dash}()]",
    "exclamation": r"[!?！？¡¿]",
    "full_stop": r"[.。।۔…]",
}
KIND = {name: class_id for class_id, name in enumerate(("symbol", *CHARACTER_KINDS))}
RATIO_FEATURES = (
    *KIND,
    "same_as_previous_word",
    "word_seen_in_line",
    "phrase_seen_in_text",
    "short_word",
    "one_character",
)
OTHER_FEATURES = (
    "log_length",
    "log_word_length",
    "starts_with_capital",
    "ends_sentence",
    "line_seen_in_text",
)
# The square root of each ratio is also included, to separate small values from zero.
FEATURE_COUNT = 2 * len(RATIO_FEATURES) + len(OTHER_FEATURES)
# Odd 64-bit multiplier for hashing several integers into one key.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Lines:
    """Non-blank lines in order, with their text index (``owner``), 1-based line number, trimmed length and features."""

    owner: np.ndarray
    number: np.ndarray
    length: np.ndarray
    features: np.ndarray


class LineFeatureExtractor:
    """Extracts line features. They depend only on the text containing the line, never on the rest of the batch."""

    def __init__(self):
        self._kinds = character_classes(list(CHARACTER_KINDS.values()))

    def describe(self, texts: Sequence[str]) -> Lines:
        """Split the texts on line feeds and extract features for each non-blank line."""
        line_lists = pc.split_pattern(pa.array(texts, pa.string()), "\n")
        trimmed = pc.utf8_trim_whitespace(line_lists.flatten())
        nonblank_idx = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
        lines = trimmed.take(nonblank_idx)
        text_idx = pc.list_parent_indices(line_lists).to_numpy()[nonblank_idx]
        line_nums = nonblank_idx - line_lists.offsets.to_numpy()[text_idx] + 1
        lengths = pc.utf8_length(lines).to_numpy()
        features = (
            self._features(lines, text_idx, lengths)
            if len(lines)
            else np.zeros((0, FEATURE_COUNT))
        )
        return Lines(text_idx, line_nums, lengths, features)

    def _features(
        self, lines: pa.Array, text_idx: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        kinds = np.concatenate(
            list(lookup_characters(self._kinds, "".join(lines.to_pylist())))
        )
        starts = np.cumsum(lengths) - lengths
        features = {
            name: np.add.reduceat(kinds == kind, starts, dtype=np.int32) / lengths
            for name, kind in KIND.items()
        }

        word_lists = pc.ascii_split_whitespace(lines)
        word_offsets = word_lists.offsets.to_numpy()[:-1]
        word_counts = pc.list_value_length(word_lists).to_numpy()
        words = word_lists.flatten().dictionary_encode()
        word_ids = words.indices.to_numpy()
        line_idx = np.repeat(np.arange(len(lines)), word_counts)
        word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
        prev_ids = _lag_within_line(word_ids, word_offsets)
        for name, mask in {
            "same_as_previous_word": word_ids == prev_ids,
            "word_seen_in_line": _is_duplicate(line_idx, word_ids),
            "phrase_seen_in_text": _is_duplicate(
                text_idx[line_idx],
                _lag_within_line(prev_ids, word_offsets),
                prev_ids,
                word_ids,
            ),
            "short_word": (word_lengths > 1) & (word_lengths <= 3),
            "one_character": word_lengths == 1,
        }.items():
            features[name] = (
                np.add.reduceat(mask, word_offsets, dtype=np.int32) / word_counts
            )

        features["log_length"] = np.log(lengths)
        features["log_word_length"] = np.log(lengths / word_counts)
        features["starts_with_capital"] = kinds[starts] == KIND["capital"]
        features["ends_sentence"] = kinds[starts + lengths - 1] >= KIND["exclamation"]
        features["line_seen_in_text"] = _is_duplicate(
            text_idx, lines.dictionary_encode().indices.to_numpy()
        )
        ratios = [features[name] for name in RATIO_FEATURES]
        return np.column_stack(
            [*ratios, *np.sqrt(ratios), *(features[name] for name in OTHER_FEATURES)]
        )


def _lag_within_line(values: np.ndarray, line_starts: np.ndarray) -> np.ndarray:
    """Return the previous word's value for each word, or -1 for the first word of a line."""
    shifted = np.roll(values, 1)
    shifted[line_starts] = -1
    return shifted


def _is_duplicate(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that duplicate an earlier row across the given columns."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = key * HASH_MULTIPLIER + column.astype(np.uint64)
    codes = pa.array(key).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
