"""Vectorized character classification and word tokenization for batches of texts."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

SPACE = ord(" ")
# Text is encoded to UTF-32 in blocks of this many characters to bound memory use on very large texts.
BLOCK_CHARACTERS = 1 << 18


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    """Convert code points back to a string; the inverse of ``to_code_points``."""
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


def character_classes(patterns: Sequence[str]) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of the last matching pattern, or 0 if none match."""
    characters = _all_characters()
    table = np.zeros(len(characters), np.uint8)
    for class_id, pattern in enumerate(patterns, start=1):
        for match in regex.finditer(f"{pattern}+", characters):
            table[match.start() : match.end()] = class_id
    return table


def lookup_characters(table: np.ndarray, text: str) -> Iterator[np.ndarray]:
    """Look up each character in a table indexed by code point, yielding one array per block."""
    for start in range(0, len(text), BLOCK_CHARACTERS):
        yield table.take(to_code_points(text[start : start + BLOCK_CHARACTERS]))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in reading order.

    Word ``i`` is ``vocabulary[code[i]]`` and spans the characters ``start[i]:end[i]`` of text ``owner[i]``.
    """

    vocabulary: pa.Array
    code: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray


class WordSplitter:
    """Tokenizer that splits texts into lowercase runs of characters matching a pattern."""

    def __init__(self, word_char_pattern: str):
        lowercase = to_code_points(pc.utf8_lower(pa.scalar(_all_characters())).as_py())
        self._folded = np.where(
            character_classes([word_char_pattern]), lowercase, np.uint32(SPACE)
        )

    def split(self, texts: Sequence[str]) -> Words:
        """Tokenize one or more texts into words."""
        blocks, boundaries, in_word = [], [], False
        for normalized in lookup_characters(self._folded, " ".join([*texts, ""])):
            word_mask = normalized != SPACE
            boundaries.append(
                len(blocks) * BLOCK_CHARACTERS
                + np.flatnonzero(np.diff(word_mask, prepend=in_word))
            )
            blocks.append(from_code_points(normalized))
            in_word = word_mask[-1]
        start, end = np.concatenate(boundaries).reshape(-1, 2).T
        words = pc.ascii_split_whitespace(
            pa.array(["".join(blocks).strip(" ")])
        ).flatten()
        encoded = words[: len(start)].dictionary_encode()
        text_start = np.cumsum([0, *(len(text) + 1 for text in texts)])
        text_index = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_start))
        )
        offset = text_start[text_index]
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_index,
            start - offset,
            end - offset,
        )


def positions_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def _all_characters() -> str:
    """Return a string of all code points in order, with surrogates replaced by NUL."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[0xD800:0xE000] = 0
    return from_code_points(code_points)
