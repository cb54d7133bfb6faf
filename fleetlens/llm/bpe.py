"""Byte-pair encoding and decoding as streaming transducers.

The encoder reads text in blocks and buffers only a short window of the current word. A token is emitted
once it is followed by the lookahead that the merge list requires, so working memory is independent of
input length, even for text with no whitespace. Token ids match those of the ``tokenizers`` library.
"""

import codecs
from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import SLICE_BYTES, map_text_batches, slice_batch
from fleetlens.llm.bpe_text import TextPreprocessor
from fleetlens.llm.bpe_vocabulary import Vocabulary

BLOCK_CHARACTERS = 1 << 16
BLOCK_TOKENS = 1 << 16
# Maximum characters of context that a pre-tokenizer pattern needs to find the end of a word.
WORD_MARGIN = 8
# Token id cache limits: maximum word length in characters and maximum number of entries.
CACHED_WORD_LENGTH = 32
CACHED_WORDS = 340_000


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` without a shuffle, returning ``doc_id`` and token ``ids`` for each input row.

    Null or empty text produces no ids. Special tokens in the text map to their ids, but none are added.
    Text is never truncated, other columns are ignored, and empty input produces no rows.
    ``with_decoded`` also computes the ``decode`` output for the ids in the same pass.
    """

    def make_transform():
        encoder = TextEncoder(vocabulary)
        decoder = TextDecoder(vocabulary)

        def encode_batch(texts: list[str]) -> list:
            # Upsampled duplicates are adjacent in a training mix, so encode each distinct text once.
            ids = {
                text: np.frombuffer(b"".join(encoder.encode(text)), np.intc)
                for text in dict.fromkeys(texts)
            }
            columns = (
                [ids, {text: decoder.decode(tokens) for text, tokens in ids.items()}]
                if with_decoded
                else [ids]
            )
            return [[column[text] for text in texts] for column in columns]

        return encode_batch

    return map_text_batches(
        docs,
        make_transform,
        "ids array<int>" + (", decoded string" if with_decoded else ""),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, including special tokens, returning ``doc_id`` and ``decoded`` text for each input row.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD. If the tokenizer declares no decoder, its token strings are joined with spaces.
    """
    ids_df = encoded.select(
        "doc_id",
        F.coalesce(F.array_compact("ids"), F.array()).cast("array<long>").alias("ids"),
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(vocabulary)
        for batch in batches:
            for chunk in slice_batch(
                batch, pc.list_value_length(batch["ids"]), SLICE_BYTES // 8
            ):
                texts = [decoder.decode(ids.values.to_numpy()) for ids in chunk["ids"]]
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "decoded": pa.array(texts, pa.string())}
                )

    return ids_df.mapInArrow(
        decode_partition, ids_df.select("doc_id").schema.add("decoded", "string")
    )


def digest_columns() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 digests of ``ids`` (space-separated decimals) and ``decoded`` to compare runs."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


class WordTransducer:
    """Incrementally tokenizes the bytes of one word, buffering at most four times the vocabulary's lookahead."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._capacity = 4 * max(vocabulary.lookahead, max(vocabulary.widths))
        self.window = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the word and return the tokens that further input cannot change."""
        stable_tokens, offset = [], 0
        while len(data) - offset > (free_bytes := self._capacity - len(self.window)):
            self.window += data[offset : offset + free_bytes]
            offset += free_bytes
            stable_tokens += self._release()
        self.window += data[offset:]
        return stable_tokens

    def finish(self, data: bytes) -> list[int]:
        """Consume the final bytes of the word and flush all remaining tokens."""
        stable_tokens = self.feed(data)
        byte_ids = self._vocabulary.byte_ids
        symbols = [byte_ids[byte] for byte in self.window]
        symbols[-1], self.window = self._vocabulary.last_byte_ids[self.window[-1]], b""
        return stable_tokens + self._merged(symbols)

    def _release(self) -> list[int]:
        """Remove and return the tokens in a full window that are followed by at least ``lookahead`` bytes."""
        tokens = self._merged([self._vocabulary.byte_ids[byte] for byte in self.window])
        retained_bytes = 0
        while retained_bytes < self._vocabulary.lookahead:
            retained_bytes += self._vocabulary.widths[tokens.pop()]
        self.window = self.window[-retained_bytes:]
        return tokens

    def _merged(self, symbols: list[int]) -> list[int]:
        """Repeatedly apply the lowest-ranked merge, leftmost first, until none applies.

        Each token is stored at the position of its first byte. Heap entries are ``rank * size + position``;
        stale entries invalidated by other merges are skipped.
        """
        ranks = self._vocabulary.ranks
        merges = self._vocabulary.merges
        size = len(symbols)
        pairs = enumerate(pairwise(symbols))
        heap = sorted(
            [
                ranks[left][right] * size + pos
                for pos, (left, right) in pairs
                if right in ranks[left]
            ]
        )
        prev_pos = list(range(-1, size))
        symbols.append(None)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            left, right, merged_id, left_width, width = merges[rank]
            if symbols[pos] != left or symbols[pos + left_width] != right:
                continue
            symbols[pos], symbols[pos + left_width], prev_pos[pos + width] = (
                merged_id,
                None,
                pos,
            )
            if (rank := ranks[merged_id].get(symbols[pos + width])) is not None:
                heappush(heap, rank * size + pos)
            if (
                pos
                and (rank := ranks[symbols[prev_pos[pos]]].get(merged_id)) is not None
            ):
                heappush(heap, rank * size + prev_pos[pos])
        return [symbol for symbol in symbols if symbol is not None]


class _WordIdCache(dict):
    """Cache of packed token ids by word. Stores only short words and is cleared when full."""

    def __init__(self, transducer: WordTransducer):
        super().__init__()
        self._transducer = transducer

    def __missing__(self, word: str) -> bytes:
        ids = _pack_ids(self._transducer.finish(word.encode()))
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class TextEncoder:
    """Streaming encoder that normalizes and pre-tokenizes text in blocks, then feeds the words to the transducer."""

    def __init__(
        self, vocabulary: Vocabulary, block_characters: int = BLOCK_CHARACTERS
    ):
        self._vocabulary = vocabulary
        self._block_characters = block_characters
        self._transducer = WordTransducer(vocabulary)
        self._rules = TextPreprocessor(vocabulary)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        # Safe split points: Unicode normalization never composes or reorders these characters with the preceding one.
        self._safe_cut = regex.compile(r"(?=\p{ccc=0})\p{NFKC_QC=Y}")
        self._word_ids = _WordIdCache(self._transducer)

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield the text's token ids in chunks of packed C integers."""
        start = 0
        for special_match in self._special.finditer(text):
            yield from self._encode_blocks(
                self._blocks(text, start, special_match.start())
            )
            yield _pack_ids([self._vocabulary.special_ids[special_match[0]]])
            start = special_match.end()
        yield from self._encode_blocks(self._blocks(text, start, len(text)))

    def _blocks(self, text: str, start: int, end: int) -> Iterator[tuple[str, bool]]:
        """Yield (normalized block, is_last) pairs for ``text[start:end]``."""
        while start < end:
            boundary = self._safe_cut.search(
                text, min(start + self._block_characters, end), end
            )
            block = text[start : (start := boundary.start() if boundary else end)]
            yield self._rules.normalized(block), start == end

    def _encode_blocks(self, blocks: Iterable[tuple[str, bool]]) -> Iterator[bytes]:
        remainder = ""
        for block, is_last in blocks:
            if is_last:
                words = self._rules.words(remainder + block)
                word_prefix = ""
            else:
                words, word_prefix, remainder = self._split_unfinished(
                    remainder + block
                )
            if words and self._transducer.window:
                yield _pack_ids(self._transducer.finish(words.pop(0).encode()))
            yield b"".join(map(self._word_ids.__getitem__, words))
            yield _pack_ids(self._transducer.feed(word_prefix.encode()))

    def _split_unfinished(self, block: str) -> tuple[list[str], str, str]:
        """Split a block into complete words, the next word's known prefix, and a remainder that needs more input."""
        words = []
        margin_start = max(len(block) - WORD_MARGIN, 0)
        for start, end in self._rules.word_spans(block):
            if end > margin_start:
                remainder_start = max(start, end - WORD_MARGIN)
                return words, block[start:remainder_start], block[remainder_start:]
            words.append(block[start:end])
        return words, "", block[margin_start:]


class TextDecoder:
    """Incremental token id decoder. Buffers only the bytes of an incomplete character between calls."""

    def __init__(self, vocabulary: Vocabulary):
        self._separator = vocabulary.separator
        self._spellings = pa.array(
            [token and self._separator + token for token in vocabulary.spellings],
            pa.binary(),
        )
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")
        self._at_start = True

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids."""
        chunks = [
            self.feed(ids[start : start + BLOCK_TOKENS])
            for start in range(0, len(ids), BLOCK_TOKENS)
        ]
        return "".join([*chunks, self.finish()])

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return any fully decoded characters."""
        token_bytes = self._spellings.take(
            ids[(ids >= 0) & (ids < len(self._spellings))]
        )
        data = token_bytes.buffers()[2].to_pybytes()[: token_bytes.total_values_length]
        if data and self._at_start:
            data, self._at_start = data.removeprefix(self._separator), False
        return self._characters.decode(data)

    def finish(self) -> str:
        """Flush and reset the decoder. An incomplete character is replaced with U+FFFD."""
        self._at_start = True
        return self._characters.decode(b"", final=True)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
