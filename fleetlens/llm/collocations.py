"""Mining the phrases whose words belong together.

A phrase is as strong as its weakest cut: the Dice coefficient of its first words and the rest. Every part
of a frequent phrase is frequent too, so the counts of ``frequent_ngrams`` are all that scoring needs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.frequent_ngrams import count_frequent_ngrams
from fleetlens.operators.joins import spread_join
from fleetlens.operators.ranking import NUM_SALTS
from fleetlens.sources.scratch import staged

# Scores are Dice coefficients in millionths, rounded down.
SCORE_SCALE = 1_000_000


def mine_phrases(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """The phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in the texts of a ``lang``.

    A-Z is lower-cased, words are separated by spaces and tabs, and no phrase reaches across ``.,;:!?`` or a
    line break. A row has ``lang``, ``phrase``, its ``count`` with overlaps, the ``left_count`` and
    ``right_count`` of the parts of its weakest cut (the first of several), that cut's ``score`` and the
    language's ``total_words``. A phrase is left out if one longer frequent phrase accounts for
    ``nested_percent`` of it. Counts and arithmetic are exact.

    A null text counts as empty, a null language as 'und', and a text of any length is counted whole. Repeated
    rows and rows with a null ``doc_id`` all count. Other columns are ignored, and an empty table gives no
    rows. ``broadcast_bytes`` is the most that is broadcast and does not affect the result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1 and max_words at least 2")
    return score_phrases(
        count_frequent_ngrams(documents, min_count, max_words, broadcast_bytes),
        nested_percent,
    )


def score_phrases(counts: DataFrame, nested_percent: int) -> DataFrame:
    """The rows of ``mine_phrases`` from those of ``count_frequent``."""
    phrases = counts.filter("n_words > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    cuts = cuts.withColumns(
        {
            "left": _subphrase(F.lit(1), F.col("cut")),
            "right": _subphrase(F.col("cut") + 1, F.col("n_words")),
        }
    )
    for side in ("left", "right"):
        parts = counts.select(
            "lang", F.col("phrase").alias(side), F.col("count").alias(f"{side}_count")
        )
        cuts = spread_join(cuts, parts, ["lang", side])
    score = F.call_function(
        "div",
        2 * SCORE_SCALE * _widen_count("count"),
        _widen_count("left_count") + _widen_count("right_count"),
    )
    weakest = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    scored = (
        cuts.groupBy("lang", "phrase", "count")
        .agg(weakest)
        .join(_max_enclosing_counts(phrases), ["lang", "phrase"], "left")
    )
    stands_alone = F.isnull("longer_count") | (
        100 * _widen_count("longer_count") < nested_percent * _widen_count("count")
    )
    totals = counts.filter("n_words = 0").select(
        "lang", F.col("count").alias("total_words")
    )
    return spread_join(scored.filter(stands_alone), totals, "lang").select(
        "lang",
        "phrase",
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "total_words",
        "weakest.score",
    )


def select_top_phrases(phrases: DataFrame, per_language: int) -> DataFrame:
    """Each language's first phrases with their ``rank``: by falling score, falling count and then their bytes.

    A histogram of the scores tells the least one that can make the list. Any number of phrases may tie at
    that score, so the list is picked per salt first, and no task sorts all the phrases of a language.
    """

    def best(rows: DataFrame, *per: Column | str) -> DataFrame:
        order = Window.partitionBy(*per).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).filter(
            F.col("rank") <= per_language
        )

    banded = staged(phrases).withColumn("band", F.floor(F.sqrt("score")))
    better = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    ) - F.col("count")
    bands = (
        banded.groupBy("lang", "band")
        .count()
        .withColumn("better", better)
        .filter(F.col("better") < per_language)
    )
    contenders = spread_join(banded, bands, ["lang", "band"], "semi").drop("band")
    return best(
        best(contenders, "lang", F.pmod(F.xxhash64("phrase"), F.lit(NUM_SALTS))), "lang"
    )


def _max_enclosing_counts(phrases: DataFrame) -> DataFrame:
    """For each phrase that lies inside longer ones, the count of the most frequent of those."""
    return (
        phrases.filter("n_words > 2")
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("length") + 1)),
        )
        .groupBy("lang", _subphrase(F.col("start"), F.col("length")).alias("phrase"))
        .agg(F.max("count").alias("longer_count"))
    )


def _subphrase(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _widen_count(count: str) -> Column:
    """A count whose products cannot overflow."""
    return F.col(count).cast("decimal(20, 0)")
