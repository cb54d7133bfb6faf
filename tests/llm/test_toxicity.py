import math
import random
import re
from collections import Counter
from dataclasses import replace
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import jobs, toxicity
from fleetlens.llm.segments import ExtremeValueLaw, find_maximal_segments
from fleetlens.llm.toxic_lexicon import MIN_LOG_ODDS, MIN_SIGNIFICANCE, STEM_LENGTH
from tests.llm.corpora import collect_by_id, documents, labels, prose
from tests.support import rows, read_stored_rows

# Nonsense words used as placeholders for toxic terms.
INSULTS = ("grobnik", "zuzzwad", "fnarg")


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, 100).split(" ")
    for position in rng.sample(range(len(words)), 4):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    if not spans or max(spans)[0] <= 0:
        return []
    best_score, _, a, b = max(spans)
    return [
        *reference_segments(scores, start, a),
        (a, b - 1, best_score),
        *reference_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(seed) if seed % 4 == 0 else prose(seed, 100)
        for seed in range(240)
    ]
    near_duplicates = [f"{make_toxic_text(0)} harmless {i}" for i in range(60)]
    targets = [*(int(seed % 4 == 0) for seed in range(240)), *[1] * 60, 1, 0, None]
    return toxicity.train(
        documents(spark, [*texts, *near_duplicates, None, "", "fnarg"]),
        labels(spark, "toxic", targets),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 5]), max_size=30))
def test_scan_finds_all_maximal_segments(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, -1) == reference_segments(scores, 0, len(scores))


def test_same_score_is_less_significant_in_longer_text():
    distribution = ExtremeValueLaw.fitted(items=99_999, segments=9, total_score=19)
    assert (distribution.rate, distribution.decay) == (1e-4, 0.5)
    assert (
        distribution.surprise(6, 10_000) == pytest.approx(3)
        and distribution.surprise(6, 100) > 3
    )


def test_detects_toxic_passages_at_any_offset(spark, model):
    first = "Grobnik, fnarg ka zuzzwad fnarg"
    second = "zuzzwad FNARG grobnik lo fnarg"
    text = f"É😀 {prose(1, 3000)} {first}! {prose(2, 100_000)} {second}"
    (row,) = collect_by_id(toxicity.score(documents(spark, [text]), model)).values()
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        first,
        second,
    ]
    assert row["predicted"] == 1 and all(
        passage["p_value"] <= 0.01 for passage in row["passages"]
    )


def test_flags_inflections_but_not_benign_words_from_near_duplicates(spark, model):
    texts = ["ka grobniks lo zuzzwadding", "harmless " * 5, prose(900)]
    assert rows(
        toxicity.score(documents(spark, texts), model), "doc_id", "predicted"
    ) == [(0, 1), (1, 0), (2, 0)]


def test_lexicon_and_scores_match_reference_despite_shared_footer(spark):
    def stem(word: str) -> str | None:
        return f"{word[:STEM_LENGTH]}*" if len(word) >= STEM_LENGTH else None

    targets = [int(seed % 3 == 0) for seed in range(150)]
    texts = [
        f"{make_toxic_text(seed) if label else prose(seed, 100)} {prose(999, 400)}"
        for seed, label in enumerate(targets)
    ]
    counts, totals = (Counter(), Counter()), [1, 1]
    for text, label in zip(texts, targets, strict=True):
        words = set(re.findall(r"\w+", text.lower()))
        counts[label].update([*words, *filter(None, map(stem, words))])
        totals[label] += len(words)
    priors = [total / sum(totals) for total in totals]
    log_odds = {}
    for token in counts[1]:
        observed = [class_counts[token] for class_counts in counts]
        clean_rate, toxic_rate = (
            (observed[label] + priors[label]) / totals[label] for label in (0, 1)
        )
        g_statistic = 2 * sum(
            n * math.log(n / sum(observed) / prior)
            for n, prior in zip(observed, priors, strict=True)
            if n
        )
        if (
            g_statistic >= MIN_SIGNIFICANCE
            and math.log(toxic_rate / clean_rate) >= MIN_LOG_ODDS
        ):
            log_odds[token] = math.log(toxic_rate / clean_rate)
    background_rates = [
        1
        - sum(counts[label][word] for word in log_odds if "*" not in word)
        / totals[label]
        for label in (0, 1)
    ]
    background_log_odds = math.log(background_rates[1] / background_rates[0])
    trained_model = toxicity.train(
        documents(spark, texts), labels(spark, "toxic", targets)
    )
    assert dict(
        zip(
            trained_model.lexicon.tokens.tolist(),
            trained_model.lexicon.log_odds,
            strict=True,
        )
    ) == pytest.approx(log_odds)

    eval_texts = [make_toxic_text(seed)[: 40 * (seed % 8)] for seed in range(200, 224)]
    low_confidence_model = replace(trained_model, intercept=-1.0, slope=0.1)
    for doc_id, row in collect_by_id(
        toxicity.score(documents(spark, eval_texts), low_confidence_model)
    ).items():
        words = re.findall(r"\w+", eval_texts[doc_id].lower())
        scores = [
            log_odds.get(word, log_odds.get(stem(word), background_log_odds))
            for word in words
        ]
        e_values = [
            trained_model.chance.rate
            * len(words)
            * math.exp(-trained_model.chance.decay * score)
            for _, _, score in reference_segments(scores, 0, len(words))
        ]
        evidence = -sum(
            math.log(e_value)
            for e_value in e_values
            if e_value <= trained_model.max_expected
        )
        assert row["score"] == pytest.approx(1 / (1 + math.exp(1 - evidence / 10)))


def test_handles_edge_case_rows(spark, model):
    actual = rows(
        toxicity.score(
            documents(spark, [None, "", "?!", "x" * 10**6], [None, 1, 1, 2]), model
        )
    )
    assert [row[0] for row in actual] == [None, 1, 1, 2]
    assert (
        len({row[1:] for row in actual}) == 1
        and 0 < actual[0][1] < 0.1
        and actual[0][2:] == (0, ())
    )
    assert not rows(toxicity.score(documents(spark, []), model))


def test_nothing_is_flagged_without_labels(spark):
    untrained_model = toxicity.train(documents(spark, []), labels(spark, "toxic", []))
    assert rows(
        toxicity.score(documents(spark, [make_toxic_text(1)]), untrained_model),
        "predicted",
        "passages",
    ) == [(0, ())]


def test_job_is_accurate_on_held_out_documents(spark, large_fleet):
    actual = collect_by_id(jobs.toxicity_scores(spark, large_fleet))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in actual.items()
    )
    held_out = [
        row
        for row in read_stored_rows(large_fleet, "labels")
        if actual[row["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((0, 0.98), (1, 0.9)):
        is_correct = [
            actual[row["doc_id"]]["predicted"] == label
            for row in held_out
            if row["toxic"] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
