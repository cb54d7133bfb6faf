"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source and converted to a sampling rate. Each document is then emitted floor(rate)
times, plus once more if a hash of its id falls below the fractional part. Documents are never shuffled or ranked,
so a source that dominates the corpus does not become a hot key. Only built-in Spark functions are used.

Independent sampling can miss the target for a source with few documents or some very long ones. Each
source can therefore try several seeds and use the one whose sample is closest to its target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.operators.numbering import numbered
from fleetlens.sources.scratch import staged

WORD = r"[^\x20\x09-\x0D]+"
# Number of hash bits that a double can represent exactly.
DRAW_BITS = 53
# Using the best of this many seeds cuts the sampling error to about 1/20 of that of a single seed.
SEEDS_TRIED = 32

# Weights keyed by source name, or a sequence assigned round-robin to sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def compute_source_rates(
    documents: DataFrame,
    size: Column,
    weights: Weights,
    budget_fraction: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Return one row per ``source``, including null, with its ``source_size``, ``weight``, ``target`` and ``rate``.

    The budget, ``budget_fraction`` of the total ``size``, is allocated by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed by weight until none exceeds its cap.
    A source missing from a weight mapping has weight 0. A null size counts as 0, and a source of size 0 has rate 0.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget_fraction, max_repeats) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, share or number of repeats"
        )
    totals = documents.groupBy("source").agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
    )
    sources = _with_weights(totals, weights)
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    target = F.least(cap, weight * _size_per_weight(sources, cap, budget_fraction))
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        F.lit(float(max_repeats)),
    )
    return sources.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def with_closest_seeds(
    rates: DataFrame,
    documents: DataFrame,
    size: Column,
    seed: int = 0,
    num_seeds: int = SEEDS_TRIED,
) -> DataFrame:
    """Add a ``seed`` per source to ``rates``, choosing the candidate whose sample size is closest to the target.

    Candidates are derived from ``seed``. Every document's ``size`` is included, with null as 0, and only one sum per
    source and seed is shuffled. Ties go to the smallest seed, and a source without documents gets a null seed.
    """
    if num_seeds < 1:
        raise ValueError("try at least one seed")
    rates = rates.drop("seed")
    same_source = F.col("source").eqNullSafe(F.col("drawn_source"))
    candidate_seeds = F.array(
        *(F.xxhash64(F.lit(seed), F.lit(attempt)) for attempt in range(num_seeds))
    )
    sampled_size = F.sum(
        F.col("size")
        * _sample_copy_count(F.col("doc_id"), F.col("rate"), F.col("seed"))
    )
    best_seeds = (
        documents.select(
            "doc_id", F.col("source").alias("drawn_source"), size.alias("size")
        )
        .join(rates.select("source", "target", "rate"), same_source)
        .withColumn("seed", F.explode(candidate_seeds))
        .groupBy("drawn_source", "target", "seed")
        .agg(F.abs(sampled_size - F.col("target")).alias("miss"))
        .groupBy("drawn_source")
        .agg(F.min(F.struct("miss", "seed"))["seed"].alias("seed"))
    )
    return staged(rates.join(best_seeds, same_source, "left").drop("drawn_source"))


def mix(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the ``rate`` of their ``source``, preserving all columns.

    Sampling depends only on ``doc_id`` and the source's ``seed`` in ``rates``, falling back to the ``seed`` argument.
    It is therefore deterministic across reruns and task retries, and rows with equal or null ids get the same
    random value. Sources missing from ``rates`` are dropped. Spark broadcasts the rates if their stored size allows,
    and otherwise splits the join's skewed partitions. Empty input gives empty output.
    """
    source_seed = (
        F.coalesce("seed", F.lit(seed)) if "seed" in rates.columns else F.lit(seed)
    )
    rates = rates.select("source", "rate", source_seed.alias("seed"))
    copy_count = _sample_copy_count(
        F.col("documents.doc_id"), F.col("rates.rate"), F.col("rates.seed")
    )
    return (
        documents.alias("documents")
        .join(rates.alias("rates"), F.expr("documents.source <=> rates.source"))
        .select(
            F.struct("documents.*").alias("document"),
            F.explode(F.array_repeat(F.lit(True), copy_count)),
        )
        .select("document.*")
    )


def _sample_copy_count(doc_id: Column, rate: Column, seed: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(seed, doc_id), 64 - DRAW_BITS) / 2.0**DRAW_BITS
    )
    return F.floor(rate).cast("int") + (uniform < rate - F.floor(rate)).cast("int")


def _with_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return staged(totals.withColumn("weight", F.coalesce(*cases, F.lit(0.0))))
    ranked = numbered(totals, "place", F.asc_nulls_last("source"))
    return ranked.withColumn(
        "weight",
        F.lit(list(map(float, weights)))[(F.col("place") % len(weights)).cast("int")],
    )


def _size_per_weight(sources: DataFrame, cap: Column, budget_fraction: float) -> float:
    """Find the scale at which the targets ``min(cap, scale * weight)`` exhaust the budget or all reach their caps.

    Uses water-filling: each iteration caps the sources over their limit and splits the remaining budget among the
    rest. The scale only increases, and each iteration collects one aggregate row regardless of the number of sources.
    """
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > cap
        total, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (total * budget_fraction - capped_size) / uncapped_weight)
            <= scale
        ):
            return scale
        scale = next_scale
