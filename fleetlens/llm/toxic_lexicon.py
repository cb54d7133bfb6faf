"""Learn per-token log-odds of toxic versus clean documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import iter_text_slices, with_text_bytes
from fleetlens.llm.words import WordSplitter, positions_in
from fleetlens.sources.scratch import staged

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Out-of-vocabulary tokens fall back to a prefix lookup, which handles unseen inflections.
STEM_LENGTH = 6
STEM_MARK = "*"
FOLDS = 5
COUNT_COLUMNS = [f"n_{fold}_{label}" for fold in range(FOLDS) for label in (0, 1)]
# Dirichlet prior: a pseudocount per token, split between the two classes in proportion to their sizes.
PRIOR_COUNT = 1.0
# Minimum G statistic and log-odds for a token to be selected for the lexicon.
MIN_SIGNIFICANCE = 12.0
MIN_LOG_ODDS = 2.5


@dataclass(frozen=True)
class Lexicon:
    """Words and stems predictive of toxicity, with their ``log_odds``. Other tokens get the background ``drift``."""

    tokens: pa.Array
    log_odds: np.ndarray
    drift: float

    def scores(self, words: pa.Array) -> np.ndarray:
        """Look up the log-odds of each word, falling back to its stem and then to ``drift``."""
        indices = positions_in(words, self.tokens)
        indices = np.where(
            indices >= 0, indices, positions_in(_stems(words), self.tokens)
        )
        return np.append(self.log_odds, self.drift)[indices]


@dataclass(frozen=True)
class TokenCounts:
    """Document frequencies in ``counts[token, fold, label]``, summed over all words in ``totals[fold, label]``."""

    tokens: pa.Array
    counts: np.ndarray
    totals: np.ndarray

    def lexicon(self, without_fold: int | None = None) -> Lexicon:
        """Build a lexicon of posterior log-odds under the Dirichlet prior (Monroe, Colaresi and Quinn, 2008)."""
        counts, totals = self._summed(without_fold)
        log_odds, selected = _score_tokens(counts, totals)
        is_word = ~pc.ends_with(self.tokens, STEM_MARK).to_numpy(zero_copy_only=False)
        clean_oov, toxic_oov = 1 - counts[selected & is_word].sum(axis=0) / totals
        return Lexicon(
            self.tokens.filter(selected),
            log_odds[selected],
            min(math.log(toxic_oov / clean_oov), 0.0),
        )

    def ever_telling(self) -> np.ndarray:
        """Return a mask of the tokens selected for the full lexicon or for any leave-one-fold-out lexicon."""
        return np.any(
            [_score_tokens(*self._summed(fold))[1] for fold in (None, *range(FOLDS))],
            axis=0,
        )

    def _summed(self, without_fold: int | None) -> tuple[np.ndarray, np.ndarray]:
        fold_mask = np.arange(FOLDS) != without_fold
        return (
            self.counts[:, fold_mask].sum(axis=1),
            self.totals[fold_mask].sum(axis=0) + 1,
        )


def count_tokens(sample: DataFrame) -> TokenCounts:
    """Compute document frequencies of words and stems in ``text`` by ``fold`` and ``label``, weighted by ``share``.

    Tokens are filtered on the executors, and only those selected for at least one lexicon are collected.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(WORD_CHARACTER)
        for batch, texts in iter_text_slices(batches):
            words = splitter.split(texts)
            word_idx, doc_idx = np.divmod(
                pc.unique(words.code.astype(np.int64) * len(texts) + words.owner),
                len(texts),
            )
            col_idx = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[
                doc_idx
            ]
            share = batch["share"].to_numpy()
            counts = np.zeros((len(COUNT_COLUMNS), len(words.vocabulary)))
            np.add.at(counts, (col_idx, word_idx), share[doc_idx])
            by_word = pa.table([words.vocabulary, *counts], ["token", *COUNT_COLUMNS])
            by_stem = by_word.set_column(
                0, "token", _stems(words.vocabulary)
            ).drop_null()
            by_stem = by_stem.group_by("token", use_threads=False).aggregate(
                [(name, "sum") for name in COUNT_COLUMNS]
            )
            yield from [
                *by_word.to_batches(),
                *by_stem.rename_columns(by_word.column_names).to_batches(),
            ]

    def to_token_counts(rows: pa.RecordBatch | pa.Table) -> TokenCounts:
        counts = np.column_stack(
            [rows[name].to_numpy() for name in COUNT_COLUMNS]
        ).reshape(-1, FOLDS, 2)
        return TokenCounts(pa.table(rows)["token"].combine_chunks(), counts, totals)

    def select_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(to_token_counts(batch).ever_telling()) for batch in batches
        )

    schema = ", ".join(["token string", *(f"{name} double" for name in COUNT_COLUMNS)])
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS]
    partial_counts = with_text_bytes(sample, ["fold", "label", "share"]).mapInArrow(
        count_partition, schema
    )
    token_counts = staged(partial_counts.groupBy("token").agg(*sums))
    totals = np.array(
        token_counts.filter(~F.col("token").endswith(STEM_MARK)).agg(*sums).first()
    ).reshape(FOLDS, 2)
    return to_token_counts(
        token_counts.mapInArrow(select_tokens, schema).toArrow().sort_by("token")
    )


def _score_tokens(
    counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token log-odds from per-label counts, and a mask of the tokens that meet the selection thresholds."""
    class_share = totals / totals.sum()
    clean_rate, toxic_rate = ((counts + PRIOR_COUNT * class_share) / totals).T
    log_odds = np.log(toxic_rate / clean_rate)
    expected = counts.sum(axis=1, keepdims=True) * class_share
    observed_to_expected = np.divide(
        counts, expected, out=np.ones_like(counts), where=counts > 0
    )
    g_statistic = 2 * (counts * np.log(observed_to_expected)).sum(axis=1)
    return log_odds, (g_statistic >= MIN_SIGNIFICANCE) & (log_odds >= MIN_LOG_ODDS)


def _stems(words: pa.Array) -> pa.Array:
    """Return each word's prefix followed by ``STEM_MARK``, or null for words shorter than ``STEM_LENGTH``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), STEM_MARK, ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), STEM_LENGTH), stems, None)
