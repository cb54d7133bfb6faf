from dataclasses import replace
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest
import regex

from fleetlens.llm import jobs, quality
from fleetlens.llm.chain_crf import ChainCrf, fit_chain_crf
from fleetlens.llm.line_features import CHARACTER_KINDS, LineFeatureExtractor
from tests.llm.corpora import collect_by_id, documents, labels, prose
from tests.support import rows, read_stored_rows


def make_junk_text(seed: int, n_words: int = 80) -> str:
    """Generate low-quality synthetic text by uppercasing prose and inserting symbols."""
    return prose(seed, n_words).upper().replace(" ", "$$$ ")


def reference_labelling_probabilities(
    crf: ChainCrf, features: np.ndarray
) -> dict[tuple, float]:
    """Compute the probability of every label sequence for one chain by enumeration."""
    padded = np.pad(features, ((1, 1), (0, 0)))
    emission_scores = [
        crf.bias + (padded[position : position + 3] * crf.weights.T).sum()
        for position in range(len(features))
    ]
    potentials = {
        labelling: np.exp(
            np.dot(labelling, emission_scores)
            + crf.coupling * sum(a == b for a, b in pairwise(labelling))
        )
        for labelling in product((0, 1), repeat=len(features))
    }
    return {
        labelling: value / sum(potentials.values())
        for labelling, value in potentials.items()
    }


def reference_line_features(text: str) -> tuple[list[str], np.ndarray]:
    """Return the non-blank lines of a text and their features, computed one line at a time."""
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    seen_trigrams = set()
    features = []
    for line_index, line in enumerate(lines):
        matched_classes = [
            [
                name
                for name, pattern in CHARACTER_KINDS.items()
                if regex.match(pattern, char)
            ]
            for char in line
        ]
        char_classes, words = [
            names[-1] if names else "symbol" for names in matched_classes
        ], line.split()
        n_previous_trigrams = len(seen_trigrams)
        seen_trigrams.update(
            zip([None, None, *words], [None, *words], words, strict=False)
        )
        word_counts = [
            sum(left == right for left, right in pairwise(words)),
            len(words) - len(set(words)),
            len(words) - (len(seen_trigrams) - n_previous_trigrams),
            sum(1 < len(word) <= 3 for word in words),
            sum(len(word) == 1 for word in words),
        ]
        ratios = [
            char_classes.count(char_class) / len(line)
            for char_class in ("symbol", *CHARACTER_KINDS)
        ]
        ratios += [count / len(words) for count in word_counts]
        flags = (
            char_classes[0] == "capital",
            char_classes[-1] in ("exclamation", "full_stop"),
            line in lines[:line_index],
        )
        features.append(
            [
                *ratios,
                *np.sqrt(ratios),
                *np.log([len(line), len(line) / len(words)]),
                *flags,
            ]
        )
    return lines, np.array(features)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(make_junk_text(seed) if seed % 3 == 0 else prose(seed) for seed in range(90)),
        None,
        "",
        "unlabelled",
    ]
    corpus = documents(spark, texts)
    labels_df = labels(
        spark, "quality", [*(int(seed % 3 > 0) for seed in range(90)), 1, 0, None, 1]
    )
    return quality.train(corpus.union(corpus), labels_df.union(labels_df))


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([5, 0, 1, 7, 2])
    crf = ChainCrf(rng.normal(size=(4, 3)), 0.3, 1.2)
    features = rng.normal(size=(lengths.sum(), 4))
    chains = [chain for chain in np.split(features, np.cumsum(lengths)) if len(chain)]
    expected = [
        sum(
            np.array(labelling) * p
            for labelling, p in reference_labelling_probabilities(crf, chain).items()
        )
        for chain in chains
    ]
    assert crf.marginals(features, lengths) == pytest.approx(np.concatenate(expected))


def test_crf_fit_maximises_penalised_likelihood():
    rng = np.random.default_rng(2)
    targets = np.repeat(rng.integers(0, 2, 40), 2)
    features = rng.normal(size=(80, 2)) + targets[:, None]
    crf = fit_chain_crf(features, targets, np.full(20, 4))

    def objective(params: np.ndarray) -> float:
        candidate_crf = ChainCrf(params[2:].reshape(2, 3), params[0], params[1])
        chains = zip(np.split(features, 20), np.split(targets, 20), strict=True)
        return (
            sum(
                np.log(
                    reference_labelling_probabilities(candidate_crf, chain)[
                        tuple(chain_targets)
                    ]
                )
                for chain, chain_targets in chains
            )
            - params @ params / 2
        )

    fitted_params = np.r_[crf.bias, crf.coupling, crf.weights.ravel()]
    assert crf.coupling > 0
    assert all(
        objective(fitted_params + step) < objective(fitted_params)
        for step in (*np.eye(8) / 10, *np.eye(8) / -10)
    )


def test_features_are_independent_of_other_texts_in_batch():
    extractor = LineFeatureExtractor()
    text = f" \n{prose(1)}\n\n{prose(1)}\r\n"
    single = extractor.describe([text])
    batched = extractor.describe([text, "", make_junk_text(1), text])
    assert (
        np.array_equal(batched.features[batched.owner == 3], single.features)
        and single.number[0] == 2
    )


def test_lines_are_labelled_individually_and_weighted_by_length(spark, model):
    good_text = prose(500, 300)
    bad_text = make_junk_text(501, 100)
    actual = collect_by_id(
        quality.score(
            documents(
                spark,
                [
                    good_text,
                    bad_text,
                    f"{good_text}\n{bad_text}",
                    f"{prose(502, 20)}\n{bad_text}",
                ],
            ),
            model,
        )
    )
    assert [actual[doc_id]["predicted"] for doc_id in range(4)] == [1, 0, 1, 0]
    first_bad_line = good_text.count("\n") + 2
    assert actual[2]["bad_lines"] == list(
        range(first_bad_line, first_bad_line + bad_text.count("\n") + 1)
    )
    assert actual[2]["score"] == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.05
    )


def test_scores_match_reference_features_and_brute_force_marginals(spark, model):
    texts = [
        f"{prose(seed, 9)}\nka ka 12 €! a\n {make_junk_text(seed, 5)}\n\n{prose(seed, 9)}\n(lo) MI"
        for seed in range(8)
    ]
    low_confidence_model = replace(
        model, field=ChainCrf(model.field.weights / 10, 0.1, 0.8)
    )
    for doc_id, row in collect_by_id(
        quality.score(documents(spark, texts), low_confidence_model)
    ).items():
        lines, features = reference_line_features(texts[doc_id])
        probabilities = reference_labelling_probabilities(
            low_confidence_model.field, (features - model.mean) / model.spread
        )
        marginals = sum(
            np.array(labelling) * p for labelling, p in probabilities.items()
        )
        assert row["score"] == pytest.approx(
            np.average(marginals, weights=list(map(len, lines)))
        )


def test_training_uses_every_line_of_long_text(spark):
    texts = [f"{make_junk_text(1, 300)}\n{prose(2, 3000)}", make_junk_text(3)]
    trained_model = quality.train(
        documents(spark, texts), labels(spark, "quality", [1, 0])
    )
    assert trained_model.mean == pytest.approx(
        np.concatenate([reference_line_features(text)[1] for text in texts]).mean(
            axis=0
        )
    )


def test_handles_edge_case_rows(spark, model):
    mostly_junk_text = prose(1, 200) + "\n" + make_junk_text(2, 100_000)
    corpus = documents(
        spark, [None, "", " \n\t", mostly_junk_text, "x" * 10**6], [None, 1, 1, 2, 3]
    )
    actual = rows(quality.score(corpus, model))
    assert actual[:3] == [(None, 0, 0, ()), (1, 0, 0, ()), (1, 0, 0, ())]
    assert actual[3][1] < 0.1 and 0 <= actual[4][1] <= 1
    assert not rows(quality.score(documents(spark, []), model))


def test_nothing_is_rejected_without_labels(spark):
    untrained_model = quality.train(documents(spark, []), labels(spark, "quality", []))
    assert rows(
        quality.score(documents(spark, [make_junk_text(1)]), untrained_model)
    ) == [(0, 0.5, 1, ())]


def test_job_is_accurate_on_held_out_documents(spark, small_fleet):
    actual = collect_by_id(jobs.quality_scores(spark, small_fleet))
    assert len(actual) == len(read_stored_rows(small_fleet, "documents"))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in actual.items()
    )
    held_out = [
        row
        for row in read_stored_rows(small_fleet, "labels")
        if actual[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        is_correct = [
            actual[row["doc_id"]]["predicted"] == label
            for row in held_out
            if row["quality"] == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0
