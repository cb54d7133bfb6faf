from collections import Counter

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.training import sample_labelled_documents
from fleetlens.llm.words import WordSplitter
from tests.support import rows

SPLITTER = WordSplitter(r"\p{L}")


def test_sample_is_bounded_and_supports_class_balancing(spark):
    corpus = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id % 100 = 0) AS label"
    )
    balanced_sample = rows(
        sample_labelled_documents(corpus, corpus, 300, balanced=True)
    )
    assert Counter((label, weight) for _, label, weight, _ in balanced_sample) == {
        (1, 1): 50,
        (0, 19.8): 250,
    }
    uniform_sample = rows(sample_labelled_documents(corpus, corpus, 300))
    assert (
        len(uniform_sample) == 300
        and sum(label for _, label, _, _ in uniform_sample) < 15
    )
    assert (
        rows(
            sample_labelled_documents(corpus.repartition(5), corpus.repartition(3), 300)
        )
        == uniform_sample
    )


def test_deduplicates_labels_and_drops_conflicting_labels(spark):
    corpus = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 1), (0, None), (1, 0), (1, 1), (2, 0)], "doc_id long, label int"
    )
    assert rows(sample_labelled_documents(corpus, labels_df, 2)) == [
        (0, 1, 1, "0"),
        (2, 0, 1, "2"),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aÉß語𝒜 1.\n\x00"), min_size=1))
def test_splitter_returns_words_with_offsets(texts):
    words = SPLITTER.split(texts)
    actual = zip(
        words.owner,
        words.start,
        words.end,
        words.vocabulary.take(words.code).to_pylist(),
        strict=True,
    )
    assert list(actual) == [
        (text_index, *match.span(), match[0].lower())
        for text_index, text in enumerate(texts)
        for match in regex.finditer(r"\p{L}+", text)
    ]
