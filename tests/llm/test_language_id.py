import math
from collections import Counter, defaultdict
from statistics import fmean
from zlib import crc32

import pyarrow as pa
import pytest
import regex

from fleetlens.llm import jobs, language_id
from tests.llm.corpora import collect_by_id, documents, prose
from tests.support import rows, read_stored_rows

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren"),
    "bb": ("zür", "ach", "ste", "ö"),
    "cc": ("ми", "ра", "ско", "ть"),
}


def make_language_model(*entries: tuple) -> language_id.LanguageModel:
    columns = ("length", "feature", "lang", "frequency")
    return language_id.LanguageModel(
        ["aa", "bb"],
        pa.table(list(map(list, zip(*entries, strict=True))), list(columns)),
    )


def test_scoring_backs_off_from_words_to_shorter_ngrams(spark):
    model = make_language_model(
        (0, "abab", "aa", 0.3),
        (0, "abab", "bb", 0.1),
        (3, " ab", "bb", 0.4),
        (3, " ab", "aa", 0.1),
        (3, "bab", "bb", 0.2),
        (3, "bab", "aa", 0.2),
        (1, "b", "aa", 0.9),
        (1, "b", "bb", 0.1),
    )
    texts = ["ABAB", "abx", "ababx", "xb", "abab, abx!", "zzz"]
    assert rows(language_id.identify(documents(spark, texts), model)) == [
        (0, "aa", pytest.approx(0.75)),
        (1, "bb", pytest.approx(0.8)),
        (2, "bb", pytest.approx(1 / (1 + math.sqrt(0.25)))),
        (3, "aa", pytest.approx(0.9)),
        (4, "bb", pytest.approx(4 / 7)),
        (5, "aa", 0.5),
    ]


def test_training_and_prediction_handle_edge_case_rows(spark):
    languages = [*SYLLABLES] * 8
    texts = [
        prose(seed, 40, SYLLABLES[language]) for seed, language in enumerate(languages)
    ]
    corpus = documents(
        spark,
        [*texts, None, "123", "qqq", "ka" * 600_000],
        lang=[*languages, "dd", "ee", None, "aa"],
    )
    model = language_id.train(corpus.union(corpus))
    assert sorted(model.languages) == [*SYLLABLES]

    mixed_language_text = prose(1, 50, SYLLABLES["aa"]) + prose(
        2, 150_000, SYLLABLES["bb"]
    )
    edge_cases = [
        None,
        "",
        "12 ?! ́",
        "Скорамитьмира",
        "kalo" * 300_000,
        mixed_language_text,
    ]
    actual = rows(
        language_id.identify(documents(spark, edge_cases, [None, 1, 1, 3, 4, 5]), model)
    )
    assert actual[:3] == [(None, "und", 0), (1, "und", 0), (1, "und", 0)]
    assert [language for _, language, _ in actual[3:]] == ["cc", "aa", "bb"]
    assert not rows(language_id.identify(documents(spark, []), model))


def test_training_and_scoring_match_unpruned_reference(spark):
    def extract_features(word: str, length: int) -> list[str]:
        return (
            [
                f" {word} "[start : start + length]
                for start in range(len(word) + 3 - length)
            ]
            if length
            else [word]
        )

    def log_likelihood(word: str, language: str) -> float:
        for length in (0, 5, 4, 3, 2, 1):
            feature_counts = counts[language, length]
            if known_features := [
                feature
                for feature in extract_features(word, length)
                if any(feature in counts[lang, length] for lang in syllables_by_lang)
            ]:
                return fmean(
                    math.log(feature_counts[feature] / feature_counts.total() or 1e-8)
                    for feature in known_features
                )
        return 0.0

    syllables_by_lang = {
        "aa": ("ka", "lo", "mi", "ö"),
        "bb": ("ka", "lo", "ren", "ö", "ö"),
        "cc": ("lo", "mi", "ren"),
    }
    languages = [*syllables_by_lang] * 6
    counts = defaultdict(Counter)
    texts = [
        prose(seed, 30, syllables_by_lang[language])
        for seed, language in enumerate(languages)
    ]
    for language, text in zip(languages, texts, strict=True):
        for word in regex.findall(r"\p{L}+", text.lower()):
            for length in range(6):
                counts[language, length].update(extract_features(word, length))
    model = language_id.train(documents(spark, texts, lang=languages))
    assert len(model.frequencies) == sum(map(len, counts.values()))

    eval_texts = [
        prose(seed, 1 + seed % 3, ("ka", "lo", "miren", "öx", "ak"))
        for seed in range(100, 160)
    ]
    expected = []
    for doc_id, text in enumerate(eval_texts):
        words = regex.findall(r"\p{L}+", text.lower())
        likelihoods = {
            language: math.exp(sum(log_likelihood(word, language) for word in words))
            for language in syllables_by_lang
        }
        best_language = max(likelihoods, key=likelihoods.get)
        expected.append(
            (
                doc_id,
                best_language,
                pytest.approx(
                    likelihoods[best_language] / sum(likelihoods.values()), abs=1e-5
                ),
            )
        )
    assert rows(language_id.identify(documents(spark, eval_texts), model)) == expected


def test_language_is_undetermined_without_training_data(spark):
    model = language_id.train(documents(spark, [], lang=[]))
    assert rows(language_id.identify(documents(spark, ["word"]), model)) == [
        (0, "und", 0)
    ]


def test_job_is_accurate_on_held_out_documents(spark, small_fleet):
    actual = collect_by_id(jobs.document_languages(spark, small_fleet))
    source_rows = read_stored_rows(small_fleet, "documents")
    assert len(actual) == len(source_rows) and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in actual.items()
    )
    is_correct = [
        actual[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in source_rows
        if actual[row["doc_id"]]["held_out"]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
