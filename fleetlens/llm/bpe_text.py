"""Text normalization and pre-tokenization consistent with the ``tokenizers`` library's Unicode tables.

Python, ``regex`` and ``tokenizers`` each bundle their own Unicode version, and they disagree on the category,
case mapping and composition of recently added characters. Blocks containing such characters use the library's
normalizers and pre-tokenizer; all other blocks use an equivalent, much faster Python implementation.
"""

import re
from collections.abc import Iterator
from unicodedata import normalize, ucd_3_2_0

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from fleetlens.llm.bpe_vocabulary import Vocabulary

# Flag and emoji ranges, which no Unicode version classifies as letters, numbers or marks.
PICTOGRAPHS = "\U0001f1e6-\U0001f1ff\U0001f300-\U0001faff"
# The versions also agree on the Basic Multilingual Plane of Unicode 3.2, expressed here as ranges.
_IS_ASSIGNED = bytes(
    ucd_3_2_0.category(chr(code_point)) != "Cn" for code_point in range(1 << 16)
)
_ASSIGNED_RANGES = "".join(
    rf"\u{run.start():04x}-\u{run.end() - 1:04x}"
    for run in re.finditer(b"\1+", _IS_ASSIGNED)
)
RECENT_CHARACTER = re.compile(f"[^{_ASSIGNED_RANGES}{PICTOGRAPHS}]")


class TextPreprocessor:
    """Applies the normalization and pre-tokenization steps that precede BPE merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._steps = vocabulary.normalizers
        self._word = regex.compile(vocabulary.word_pattern)
        self._normalizer = normalizers.Sequence(
            [getattr(normalizers, name)() for name in self._steps]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(vocabulary.word_pattern), "removed", invert=True
        )

    def normalized(self, block: str) -> str:
        """Apply all normalizers to the block."""
        if _has_recent_character(block):
            return self._normalizer.normalize_str(block)
        for name in self._steps:
            # ``tokenizers`` lowercases each character independently, so the final-sigma rule must not apply.
            block = (
                block.replace("Σ", "σ").lower()
                if name == "Lowercase"
                else normalize(name, block)
            )
        return block

    def words(self, block: str) -> list[str]:
        """Split a normalized block into words."""
        if _has_recent_character(block):
            return [word for word, _ in self._splitter.pre_tokenize_str(block)]
        return self._word.findall(block, concurrent=False)

    def word_spans(self, block: str) -> Iterator[tuple[int, int]]:
        """Return the start and end offsets of each word produced by ``words``."""
        if _has_recent_character(block):
            return (span for _, span in self._splitter.pre_tokenize_str(block))
        return (match.span() for match in self._word.finditer(block, concurrent=False))


def _has_recent_character(block: str) -> bool:
    return not block.isascii() and RECENT_CHARACTER.search(block) is not None
