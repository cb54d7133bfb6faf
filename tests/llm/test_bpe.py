import json
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm import bpe, jobs
from fleetlens.llm.bpe_vocabulary import load_vocabulary, compute_lookahead
from tests.llm.corpora import collect_by_id, documents, prose
from tests.support import get_physical_plan, rows, read_stored_rows

EDGE_CASE_TEXTS = [
    "",
    " \t\n ",
    "It's THEY'LL we'd 'tis !'s '' 'l 1234.5 ½ ①",
    "ΟΔΟΣ İstanbul ẞ ǅ ﬁ é ạ́ 각 한국어",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "no\xa0break\x85next\x1cfield　wide​zero\x00nul\r\n",
    "👩‍👩‍👧 日本語のテキスト、句読点。",
    "a" * 9001 + " " + "!" * 7000 + "'s" + " " * 6000 + "x",
    "".join(random.Random(1).choices("etaoinshré", k=70_000)),
    prose(1, 30_000),
]
FRAGMENTS = [
    *"ab'sltd !.1\n\tΣé̩́가",
    "ll",
    "the",
    "    ",
    "!!!!!!!!!",
    "wordwordword",
    "<|endoftext|>",
]
# A combining mark, an uppercase letter, a letter and a digit assigned only in some Unicode versions, plus an emoji.
FRAGMENTS += "\u1df9\ua7cb\U000323b0\U00011de0\U0001fae0"


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return load_vocabulary(path), Tokenizer.from_file(str(path))


def encode_to_ids(encoder: bpe.TextEncoder, text: str) -> list[int]:
    return np.frombuffer(b"".join(encoder.encode(text)), np.intc).tolist()


def test_lookahead_covers_longest_merge_chain():
    assert compute_lookahead([]) == 1
    assert compute_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 2
    # Whether 'a' merges with 'b' depends on whether 'c' is followed by 'd'.
    assert compute_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 4
    with pytest.raises(ValueError, match="out of order"):
        compute_lookahead([("ab", "a"), ("a", "b")])


@settings(max_examples=300, deadline=None, database=None)
@given(
    fragments=st.lists(st.sampled_from(FRAGMENTS), max_size=40),
    block=st.integers(1, 30),
)
def test_token_ids_are_independent_of_block_boundaries(tokenizers, fragments, block):
    (vocabulary, reference), text = tokenizers, "".join(fragments)
    assert (
        encode_to_ids(bpe.TextEncoder(vocabulary, block), text)
        == reference.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_unicode_categories_casing_and_ordering_match_reference(tokenizers, plane):
    vocabulary, reference = tokenizers
    characters = [
        chr(code)
        for code in range(plane << 16, (plane + 1) << 16)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{character}\u0323 !\u0301{character}1" for character in characters]
    encoder = bpe.TextEncoder(vocabulary)
    expected = reference.encode_batch(texts, add_special_tokens=False)
    assert not [
        text
        for text, encoding in zip(texts, expected, strict=True)
        if encode_to_ids(encoder, text) != encoding.ids
    ]


@pytest.mark.parametrize("letters", ["a", "ha", "etaoin", "abcdefghijklmnopqrstuvwxyz"])
def test_long_word_is_tokenized_incrementally_with_bounded_window(tokenizers, letters):
    (vocabulary, reference), word = tokenizers, "".join(
        random.Random(2).choices(letters, k=20_000)
    )
    transducer = bpe.WordTransducer(vocabulary)
    emitted_ids = []
    for start in range(0, len(word), 37):
        emitted_ids += transducer.feed(word[start : start + 37].encode())
        assert len(transducer.window) <= 4 * vocabulary.lookahead
    assert (
        emitted_ids
        and emitted_ids + transducer.finish(b"") == reference.encode(word).ids
    )


def test_decoder_buffers_only_incomplete_characters():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoder = bpe.TextDecoder(load_vocabulary(path))
    reference = Tokenizer.from_file(str(path))
    ids = np.array(reference.encode("a𝄞b").ids)
    chunks = [decoder.feed(ids[i : i + 1]) for i in range(len(ids))]
    assert [chunk for chunk in chunks if chunk] == ["a", "𝄞", "b"] and "" in chunks
    random_ids = np.random.default_rng(3).integers(0, 400, 3000)
    assert decoder.decode(random_ids) == reference.decode(random_ids.tolist())


def test_edge_case_encoding_and_decoding_match_reference(spark, tokenizers):
    vocabulary, reference = tokenizers
    texts = [None, *EDGE_CASE_TEXTS]
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded_df = bpe.encode(documents(spark, texts), vocabulary)
    assert rows(encoded_df) == list(
        enumerate(map(tuple, expected))
    ) and "Exchange" not in get_physical_plan(encoded_df)
    decoded = [text for _, text in rows(bpe.decode(encoded_df, vocabulary))]
    assert decoded == reference.decode_batch(expected, skip_special_tokens=False)
    assert vocabulary.separator or decoded == ["", *EDGE_CASE_TEXTS]


def test_handles_nulls_duplicates_unknown_ids_and_empty_input(spark):
    vocabulary = jobs.load_production_vocabulary()
    duplicates_df = bpe.encode(
        documents(spark, ["A", "A", "A"], [7, 7, None]), vocabulary, with_decoded=True
    )
    assert rows(duplicates_df) == [
        (None, (320,), "a</w>"),
        (7, (320,), "a</w>"),
        (7, (320,), "a</w>"),
    ]
    invalid_ids_df = spark.sql(
        "FROM VALUES (1, array(-1, 320, NULL, 999999, 320)), (2, NULL) AS (doc_id, ids)"
    )
    assert rows(bpe.decode(invalid_ids_df, vocabulary)) == [(1, "a</w> a</w>"), (2, "")]
    assert not rows(
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE).read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "stripping.json").write_text(
        json.dumps(config | {"normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(ValueError, match="StripAccents"):
        load_vocabulary(tmp_path / "stripping.json")


def test_job_digests_match_reference(spark, small_fleet):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    actual = collect_by_id(jobs.token_digests(spark, small_fleet))
    for document in read_stored_rows(small_fleet, "documents"):
        ids = reference.encode(document["text"] or "", add_special_tokens=False).ids
        assert actual.pop(document["doc_id"]) == {
            "doc_id": document["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
    assert not actual
