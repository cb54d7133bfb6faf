"""Prefix and substring matching between two tables using equi-joins.

Comparing every text with every fragment would require a cross join. Instead, each text is exploded into
substrings of the lengths found among the fragments, and these are used as join keys. Only the set of lengths
is shared with every task; fragments totaling n characters have fewer than sqrt(2n) + 1 distinct lengths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import spread_join


def find_matching_prefixes(texts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the distinct ``fragments.fragment`` values that are a prefix of any ``texts.text``."""
    return (
        _match_fragments(texts, fragments, F.array(F.lit(1)))
        .select("fragment")
        .distinct()
    )


def find_substring_matches(texts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``texts.text`` and ``fragments.fragment`` where the text contains the fragment."""
    start_positions = F.sequence(F.lit(1), F.length("text") - F.col("length") + 1)
    return _match_fragments(
        texts.select("text").distinct(), fragments, start_positions
    ).distinct()


def _match_fragments(
    texts: DataFrame, fragments: DataFrame, start_positions: Column
) -> DataFrame:
    lengths = fragments.agg(F.collect_set(F.length("fragment"))).scalar()
    substrings = (
        texts.select("text", lengths.alias("lengths"))
        .select("text", F.explode("lengths").alias("length"))
        .filter(F.col("length") <= F.length("text"))
        .select("text", "length", F.explode(start_positions).alias("start"))
        .select(
            "text",
            F.substring("text", F.col("start"), F.col("length")).alias("fragment"),
        )
    )
    return spread_join(
        substrings, fragments.select("fragment").distinct(), "fragment", "semi"
    )
