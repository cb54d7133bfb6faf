"""Forecast the number of online clients per server from its daily load profile.

Servers are in different time zones, so each gets its own hourly curve: a weighted mean of its polls in
which nearby hours have the most weight. On weekends the curve is scaled by a single fleet-wide factor.
Polls are pre-aggregated into 48 buckets per server using integer sums, so the cost of the fit does not
depend on the number of polls and its result does not depend on summation order.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import HOUR, period_number, utc_date
from fleetlens.operators.servers import ROUTES

HOURS_PER_DAY = 24
# A poll's weight is multiplied by this factor for each hour of distance from the target hour.
HOURLY_DECAY = 0.25
# Decimal sums are deterministic regardless of summation order.
DECIMAL_TYPE = "decimal(38,9)"


def compute_poll_loads(polls: DataFrame) -> DataFrame:
    """Sum each poll's counters into ``actual``, dropping duplicates and polls with a null counter."""
    actual = sum(F.col(route) for route in ROUTES)
    return (
        polls.select("poll_id", "server_id", "polled_at", actual.alias("actual"))
        .dropna(subset="actual")
        .distinct()
    )


def aggregate_hourly_loads(loads: DataFrame) -> DataFrame:
    """Count ``polls`` and sum ``clients`` per server, hour of day and weekend flag."""
    return loads.groupBy("server_id", *_calendar_features()).agg(
        F.count("*").alias("polls"), F.sum("actual").alias("clients")
    )


def fit_profiles(buckets: DataFrame) -> DataFrame:
    """Fit each server's expected weekday load for the 24 UTC hours (``curve``) and the ``weekend_factor``.

    The row with a null ``server_id`` is the fleet average, used as the fallback for unseen servers.
    """
    fleet = buckets.groupBy("hour", "is_weekend").agg(
        F.sum("polls").alias("polls"), F.sum("clients").alias("clients")
    )
    history = F.sort_array(
        F.collect_list(F.struct("hour", "is_weekend", "polls", "clients"))
    )

    def estimate_load(hour: Column) -> Column:
        def weighted_sum(value_fn) -> Column:
            def accumulate(acc: Column, bucket: Column) -> Column:
                delta = F.abs(bucket["hour"] - hour)
                return acc + value_fn(bucket) * F.exp(
                    math.log(HOURLY_DECAY) * F.least(delta, HOURS_PER_DAY - delta)
                )

            return F.aggregate("history", F.lit(0.0), accumulate)

        weekday_polls = weighted_sum(
            lambda bucket: bucket["polls"] * _day_factor(bucket["is_weekend"])
        )
        return weighted_sum(lambda bucket: bucket["clients"]) / weekday_polls

    return (
        buckets.unionByName(fleet, allowMissingColumns=True)
        .groupBy("server_id")
        .agg(history.alias("history"))
        .withColumn("weekend_factor", _weekend_factor(buckets))
        .withColumn(
            "curve",
            F.transform(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)), estimate_load),
        )
        .select("server_id", "curve", "weekend_factor")
    )


def forecast(polls: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a non-negative ``predicted`` load for each row's ``server_id`` and ``polled_at``."""
    profile = F.struct("curve", "weekend_factor").alias("profile")
    fallback_profile = (
        profiles.filter(F.col("server_id").isNull()).select(profile).scalar()
    )
    predicted = F.get("curve", F.col("hour")) * _day_factor(F.col("is_weekend"))
    return (
        polls.join(profiles.select("server_id", profile), "server_id", "left")
        .withColumn("profile", F.coalesce("profile", fallback_profile))
        .select(*polls.columns, "profile.*", *_calendar_features())
        .select(*polls.columns, F.greatest(predicted, F.lit(0.0)).alias("predicted"))
    )


def _calendar_features() -> list[Column]:
    hour = F.pmod(period_number("polled_at", HOUR), F.lit(HOURS_PER_DAY)).cast("int")
    return [
        hour.alias("hour"),
        (F.weekday(utc_date("polled_at")) >= 5).alias("is_weekend"),
    ]


def _day_factor(is_weekend: Column) -> Column:
    return F.when(is_weekend, F.col("weekend_factor")).otherwise(1.0)


def _weekend_factor(buckets: DataFrame) -> Column:
    """Return the weekend-to-weekday load ratio over matching servers and hours, or 1 if it cannot be estimated."""
    mean_load = (F.col("clients") / F.col("polls")).cast(DECIMAL_TYPE)
    paired_loads = (
        buckets.groupBy("server_id", "hour")
        .agg(
            F.max(F.when(F.col("is_weekend"), mean_load)).alias("weekend"),
            F.max(F.when(~F.col("is_weekend"), mean_load)).alias("weekday"),
        )
        .dropna()
    )
    ratio = F.try_divide(
        F.sum("weekend").cast("double"), F.sum("weekday").cast("double")
    )
    return paired_loads.agg(F.when(ratio > 0, ratio).otherwise(1.0)).scalar()
