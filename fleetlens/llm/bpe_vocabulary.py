"""Load a byte-level BPE tokenizer file and compute the lookahead its merges require."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import regex

# Bytes that byte-level vocabularies map to their own code point; the rest are mapped from U+0100 upward.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Word regex used by the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


@dataclass(frozen=True)
class Vocabulary:
    """Settings and lookup tables for encoding and decoding. Size depends on the tokenizer, not the corpus.

    ``ranks[left][right]`` is an index into ``merges``, whose entries hold the left, right and merged token ids
    and the byte lengths of the left and merged tokens. ``spellings`` maps each id to its decoded bytes.
    """

    normalizers: tuple[str, ...]
    word_pattern: str
    special_ids: dict[str, int]
    byte_ids: list[int]
    last_byte_ids: list[int]
    ranks: list[dict[int, int]]
    merges: list[tuple[int, int, int, int, int]]
    widths: list[int]
    lookahead: int
    spellings: list[bytes]
    separator: bytes


def compute_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    New input invalidates earlier tokens only from right to left, one token per merge: a merge ``(a, b)``
    makes ``a`` unstable if ``b`` is, and a later merge propagates this only if its right token was built
    from ``a``. The lookahead is therefore bounded by the longest such merge chain, measured in bytes
    (based on Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). One extra byte covers the
    end-of-word suffix. Raises ``ValueError`` unless every token is produced once, before it is used.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    lookaheads: dict[str, int] = defaultdict(int)
    for rank, (left, right) in reversed(list(enumerate(merges))):
        if (
            rank_by_token[left + right] != rank
            or max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} is out of order, so no lookahead is safe"
            )
        chain_length = len(left) + lookaheads[left]
        while right:
            lookaheads[right] = max(lookaheads[right], chain_length)
            right = merges[rank_by_token[right]][0] if right in rank_by_token else ""
    return 1 + max(lookaheads.values(), default=0)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a ``tokenizers`` JSON file on the driver; tasks receive the vocabulary from the driver.

    Truncation, padding and post-processing are not applied. Raises ``ValueError`` for any other setting
    that the encoder does not support.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    decoder = (config["decoder"] or {}).get("type")
    _require(model["type"] == "BPE", "a model other than BPE")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        _require(not model.get(option), option)
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        _require(
            not any(token[option] for token in added_tokens),
            f"{option} on an added token",
        )
    _require(decoder in (None, "ByteLevel"), f"the {decoder} decoder")

    token_to_id = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = _byte_alphabet()
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    id_to_token = {
        token_id: token for token, token_id in (token_to_id | special_ids).items()
    }
    tokens = [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
    merge_ids = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in merges
    ]
    widths = [1] * len(tokens)
    ranks = [{} for _ in tokens]
    for rank, (left, right, merged) in enumerate(merge_ids):
        widths[merged], ranks[left][right] = widths[left] + widths[right], rank
    word_pattern = _word_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
    return Vocabulary(
        normalizers=_normalizers(
            _steps(config["normalizer"], "normalizers"), word_pattern
        ),
        word_pattern=word_pattern,
        special_ids=special_ids,
        byte_ids=[token_to_id[char] for char in alphabet],
        last_byte_ids=[token_to_id[char + suffix] for char in alphabet],
        ranks=ranks,
        merges=[
            (left, right, merged, widths[left], widths[merged])
            for left, right, merged in merge_ids
        ],
        widths=widths,
        lookahead=compute_lookahead(merges),
        spellings=[
            _token_to_bytes(token, alphabet if decoder else {}) for token in tokens
        ],
        separator=b"" if decoder else b" ",
    )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping, ordered by byte value."""
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    return {
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte): byte
        for byte in range(256)
    }


def _token_to_bytes(token: str, alphabet: dict[str, int]) -> bytes:
    """Convert a token to bytes, falling back to UTF-8 if it has characters outside the alphabet."""
    return (
        bytes(map(alphabet.get, token))
        if alphabet.keys() >= set(token)
        else token.encode()
    )


def _steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("the tokenizer's pre-tokenizer is not supported")


def _normalizers(steps: list[dict], word_pattern: str) -> tuple[str, ...]:
    """Validate and return normalizer names. Whitespace collapsing is skipped as a no-op if words exclude whitespace."""
    if not regex.search(r"\s", "".join(regex.findall(word_pattern, " a\t1\n. "))):
        steps = [step for step in steps if step != COLLAPSE_SPACES]
    for step in steps:
        _require(step["type"] in NORMALIZERS, f"the {step['type']} normalizer")
    return tuple(step["type"] for step in steps)


def _require(supported: bool, feature: str) -> None:
    if not supported:
        raise ValueError(f"the tokenizer uses {feature}, which is not supported")
