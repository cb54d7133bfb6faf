import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm import anchors, jobs
from fleetlens.llm.batches import get_shuffle_partitions
from fleetlens.llm.definitions import REPEATED_PASSAGES_SQL
from fleetlens.llm.substring_dedup import remove_duplicate_spans
from fleetlens.llm.suffix_automaton import MAX_BYTES_PER_WORD, SuffixAutomaton
from tests.llm.corpora import collect_by_id, documents, prose
from tests.support import (
    assert_same_rows,
    configured,
    database,
    get_physical_plan,
    rows,
    collect_tuples,
)

SMALL_VOCAB_SEQUENCES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def reference_substring_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[int, list[str]]]:
    """Return each document's word count and the words left after removing n-grams seen in earlier documents."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = [word.decode() for word in (texts[doc_id] or "").encode().split()]
        ngrams = [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        result[doc_id] = len(words), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return result


def assert_matches_reference(result_df, texts: list[str | None], window: int) -> None:
    actual = collect_by_id(result_df)
    assert len(actual) == len(texts)
    for doc_id, (n_words, retained_words) in reference_substring_dedup(
        dict(enumerate(texts)), window
    ).items():
        row = actual[doc_id]
        assert (row["n_words"], row["n_removed"], row["text"].split()) == (
            n_words,
            n_words - len(retained_words),
            retained_words,
        )


def make_near_duplicates(count: int, n_words: int = 120) -> list[str]:
    base_words = prose(1, n_words).split()
    rng = random.Random(2)
    edit_positions = [rng.randrange(n_words) for _ in range(count)]
    return [
        " ".join(
            [
                *base_words[:position],
                f"edit{rng.randrange(3)}",
                *base_words[position + 1 :],
            ]
        )
        for position in edit_positions
    ]


@given(
    st.lists(SMALL_VOCAB_SEQUENCES, max_size=5),
    SMALL_VOCAB_SEQUENCES,
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(
    passages, words, before_doc_id
):
    serialized = SuffixAutomaton.compiled(enumerate(passages)).packed()
    assert len(serialized) <= MAX_BYTES_PER_WORD * (
        1 + len(passages) + sum(map(len, passages))
    )
    automaton = SuffixAutomaton.unpacked(serialized)
    earlier_texts = [b"", *(b"".join(passage) for passage in passages[:before_doc_id])]
    expected_lengths = [
        max(
            length
            for length in range(end + 1)
            if any(
                b"".join(words[end - length : end]) in text for text in earlier_texts
            )
        )
        for end in range(1, len(words) + 1)
    ]
    assert list(automaton.matching_statistics(words, before_doc_id)) == expected_lengths


@pytest.mark.parametrize(
    ("window", "settings"),
    [(1, {}), (7, {}), (7, {"shard_words": 40, "broadcast_bytes": 0})],
)
def test_dedup_matches_brute_force_on_small_vocabulary(spark, window, settings):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(80)]
    assert_matches_reference(
        remove_duplicate_spans(documents(spark, texts), window, **settings),
        texts,
        window,
    )


def test_deduplicates_large_clusters_and_shared_footer_without_broadcast(spark):
    footer = prose(3, 60)
    texts = [
        *make_near_duplicates(300),
        *[prose(4)] * 200,
        *(f"{prose(seed, 30)} {footer}" for seed in range(10, 210)),
    ]
    random.Random(5).shuffle(texts)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_reference(
            remove_duplicate_spans(
                documents(spark, texts), shard_words=1000, broadcast_bytes=0
            ),
            texts,
            50,
        )


def test_passage_in_many_contexts_has_at_most_one_reference_per_task(spark):
    texts = [f"before{doc_id} {prose(3, 70)} after{doc_id}" for doc_id in range(200)]
    corpus = documents(spark, texts).select(
        "doc_id", F.hash("text").alias("edition"), F.col("text").cast("binary")
    )
    spans_df = anchors.find_candidate_spans(corpus, 50)
    references = rows(spans_df.filter("is_reference").select("doc_id").distinct())
    assert references[0] == (0,) and len(references) <= get_shuffle_partitions(corpus)


def test_threshold_is_exact_and_whitespace_outside_removed_spans_is_preserved(spark):
    texts = [
        "a b c d e",
        " x\ta b\nc  y\n",
        "a b x c d",
        "A b c",
        "q r s q r s",
        "b c d e z a b c",
    ]
    actual = collect_by_id(remove_duplicate_spans(documents(spark, texts), 3))
    assert [actual[doc_id]["text"] for doc_id in range(6)] == [
        texts[0],
        " x\ty\n",
        *texts[2:5],
        "z ",
    ]
    assert actual[5]["spans"] == [{"start": 0, "end": 4}, {"start": 5, "end": 8}]


def test_handles_edge_case_rows(spark):
    long_text = prose(6, 120_000)
    short_text = prose(7, 50)
    ids = [None, -(2**63), 1, 1, 2, 2, 2, 3, 4, 5, 2**63 - 1, None]
    texts = [
        short_text,
        long_text,
        short_text,
        short_text,
        short_text,
        short_text,
        prose(8, 60),
        None,
        "",
        " \n",
        f"new {long_text}",
        long_text,
    ]
    assert rows(
        remove_duplicate_spans(documents(spark, texts, ids)),
        "doc_id",
        "n_words",
        "n_removed",
    ) == [
        *[
            (None, 50, 0),
            (None, 120_000, 0),
            (-(2**63), 120_000, 0),
            (1, 50, 0),
            (1, 50, 0),
        ],
        *[
            (2, 50, 50),
            (2, 50, 50),
            (2, 60, 0),
            (3, 0, 0),
            (4, 0, 0),
            (5, 0, 0),
            (2**63 - 1, 120_001, 120_000),
        ],
    ]


def test_full_texts_are_shuffled_only_once(spark, tiny_fleet):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_physical_plan(
            remove_duplicate_spans(
                spark.read.parquet(f"{tiny_fleet}/documents.parquet")
            )
        )
    assert re.search(r"ReusedExchange \[doc_id#\d+L, edition#\d+, text#\d+]", plan)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_corpus(spark, small_fleet):
    source_columns = pq.read_table(f"{small_fleet}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, (n_words, retained_words) in reference_substring_dedup(
            dict(zip(source_columns["doc_id"], source_columns["text"], strict=True)), 50
        ).items()
    ]
    assert any(n_removed for _, _, n_removed, _ in expected)
    actual = jobs.repeated_passages(spark, small_fleet).toArrow()
    assert sorted(collect_tuples(actual.drop_columns("spans"))) == expected
    assert_same_rows(
        actual, database(small_fleet).sql(REPEATED_PASSAGES_SQL).to_arrow_table()
    )
