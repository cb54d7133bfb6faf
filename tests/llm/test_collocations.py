import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import frequent_ngrams, jobs
from fleetlens.llm.collocations import mine_phrases, score_phrases, select_top_phrases
from fleetlens.llm.definitions import TOP_PHRASES_SQL
from fleetlens.llm.misra_gries import Summary, merge_summaries, summarize
from tests.llm.corpora import documents, prose
from tests.support import assert_same_rows, database, rows

REPORT_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "total_words",
    "score",
)
STREAMS = st.lists(
    st.lists(st.integers(0, 3) | st.integers(0, 60), max_size=40),
    min_size=1,
    max_size=12,
)


def reference_collocations(langs, texts, min_count: int, top_n: int) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in zip(langs, texts, strict=True):
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            ngrams = (
                tuple(words[i : i + n])
                for n in (1, 2, 3, 4)
                for i in range(len(words) - n + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    report = []
    for lang, freq in sorted(counts_by_lang.items()):
        total = sum(count for words, count in freq.items() if len(words) == 1)
        frequent = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        subphrases = (
            (ngram, ngram[i : i + n])
            for ngram in frequent
            for n in range(2, len(ngram))
            for i in range(len(ngram))
        )
        scored = []
        for words in frequent - {
            sub for parent, sub in subphrases if 100 * freq[parent] >= 80 * freq[sub]
        }:
            split_counts = [
                (freq[words[:split]], freq[words[split:]])
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda counts: 2_000_000 * freq[words] // sum(counts)
            )
            scored.append(
                (
                    " ".join(words),
                    freq[words],
                    left,
                    right,
                    total,
                    2_000_000 * freq[words] // (left + right),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        report += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_n], start=1)
        ]
    return report


@given(STREAMS, STREAMS, st.integers(1, 25))
def test_merged_summaries_retain_all_heavy_hitters(
    left_streams, right_streams, threshold
):
    exact_counts = Counter(
        key for stream in left_streams + right_streams for key in stream
    )
    capacity = exact_counts.total() // threshold + 1
    partial_summaries = [
        summarize(
            (
                Summary(*np.unique(np.array(keys, np.uint32), return_counts=True))
                for keys in streams
            ),
            capacity,
        )
        for streams in (left_streams, right_streams)
    ]
    summary = merge_summaries(partial_summaries, capacity)
    counters = dict(zip(summary.keys.tolist(), summary.counts.tolist(), strict=True))
    assert len(counters) <= capacity and summary.error < threshold
    assert all(
        0 <= count - counters.get(key, 0) <= summary.error
        for key, count in exact_counts.items()
    )
    assert {key for key, count in exact_counts.items() if count >= threshold} <= set(
        summary.reaching(threshold).tolist()
    )


@pytest.mark.parametrize("settings", [{}, {"broadcast_bytes": 0}])
def test_edge_case_rows_match_brute_force(spark, monkeypatch, settings):
    monkeypatch.setattr(frequent_ngrams, "PORTION_BYTES", 50_000)
    texts = [prose(seed, 300, ("ka", "lo", "É", "𝔵")) for seed in range(40)]
    texts += [
        None,
        "",
        " .\t",
        "Ha ha HA ha\tha ha ha ha ha",
        "no break here\vnow " * 9,
        prose(50, 100_000),
    ]
    texts += ["New York City! New York, new\rYork"] * 14
    langs = [("en", None, "und", "", "de")[i % 5] for i in range(len(texts))]
    ids = [i if i % 7 else None for i in range(46)] + [46] * 14
    phrases_df = mine_phrases(
        documents(spark, texts, ids, lang=langs), min_count=5, **settings
    )
    assert rows(
        select_top_phrases(phrases_df, 150), *REPORT_COLUMNS
    ) == reference_collocations(langs, texts, 5, 150)


def test_finds_phrase_at_min_count_spread_across_partitions(spark):
    texts = [
        f"{' '.join(f'w{doc_id}x{word}' for word in range(300))}. just enough"
        for doc_id in range(30)
    ]
    texts += ["too few"] * 29
    phrases_df = mine_phrases(documents(spark, texts, lang=["en"] * 59).repartition(12))
    assert rows(phrases_df) == [
        ("en", "just enough", 30, 30, 30, 30 * 302 + 58, 1_000_000)
    ]


def test_arithmetic_is_exact_beyond_64_bits(spark):
    large_count = 2**62
    counts = [
        ("", large_count),
        ("a", large_count + 1),
        ("b", large_count),
        ("a b", large_count),
    ]
    counts = [("en", len(phrase.split()), phrase, count) for phrase, count in counts]
    scored_df = score_phrases(
        spark.createDataFrame(
            counts, "lang string, n_words int, phrase string, count long"
        ),
        80,
    )
    assert rows(scored_df, "phrase", "score") == [("a b", 999_999)]


def test_empty_input_returns_no_rows(spark):
    assert (
        select_top_phrases(mine_phrases(documents(spark, [], lang=[])), 10).count() == 0
    )


def test_job_matches_brute_force_on_sample_corpus(spark, small_fleet):
    corpus = pq.read_table(f"{small_fleet}/documents.parquet").to_pydict()
    expected = reference_collocations(corpus["lang"], corpus["text"], 30, 2000)
    actual = jobs.strongest_phrases(spark, small_fleet)
    assert expected and rows(actual) == expected
    assert_same_rows(
        actual, database(small_fleet).sql(TOP_PHRASES_SQL).to_arrow_table()
    )
