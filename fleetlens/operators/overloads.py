"""Detect server overload episodes and summarize the request traffic during each."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import is_true
from fleetlens.functions.times import DAY, period_number
from fleetlens.operators.joins import spread_join
from fleetlens.operators.servers import CONNECTION_LIMIT, THREAD_LIMIT, queued_files
from fleetlens.sources.scratch import staged


def detect_overload_episodes(
    polls: DataFrame,
    servers: DataFrame,
    thread_limit: int = THREAD_LIMIT,
    connection_limit: int = CONNECTION_LIMIT,
) -> DataFrame:
    """Group each server's consecutive polls at or above a limit into episodes with peak metrics.

    ``ended`` is the time of the next healthy (not overloaded) poll. This is a gaps-and-islands grouping: an
    episode's polls and the poll that ends it have the same number of preceding healthy polls. That running count
    is computed within each day and then across days, so no single task sorts all of a server's polls.
    """
    is_overloaded = is_true(
        (F.col("threads") >= thread_limit)
        | (F.col("connection_count") >= connection_limit)
    )
    queue_size = F.array_size(queued_files()).cast("long").alias("queue")
    day = period_number("polled_at", DAY).alias("day")
    poll_columns = (
        "poll_id",
        "server_id",
        "polled_at",
        "threads",
        "connection_count",
        queue_size,
    )
    distinct_polls = staged(
        polls.select(
            *poll_columns, day, (~is_overloaded).cast("int").alias("calm")
        ).distinct()
    )

    def count_prior_healthy_polls(partition_by: list[str], *order_by: str) -> Column:
        return F.sum("calm").over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        ) - F.col("calm")

    def when_overloaded(value: Column | str) -> Column:
        return F.when(
            F.col("calm") == 0, F.col(value) if isinstance(value, str) else value
        )

    daily_counts = distinct_polls.groupBy("server_id", "day").agg(
        F.sum("calm").alias("calm")
    )
    daily_offsets = daily_counts.select(
        "server_id",
        "day",
        count_prior_healthy_polls(["server_id"], "day").alias("carried"),
    )
    episodes = (
        distinct_polls.join(daily_offsets, ["server_id", "day"])
        .withColumn(
            "run",
            F.col("carried")
            + count_prior_healthy_polls(["server_id", "day"], "polled_at", "poll_id"),
        )
        .groupBy("server_id", "run")
        .agg(
            F.min(when_overloaded(F.struct("polled_at", "poll_id")))["poll_id"].alias(
                "first_poll_id"
            ),
            F.min(when_overloaded("polled_at")).alias("started"),
            F.min(F.when(F.col("calm") == 1, F.col("polled_at"))).alias("ended"),
            F.count(when_overloaded("poll_id")).alias("polls"),
            F.max(when_overloaded("threads")).alias("peak_threads"),
            F.max(when_overloaded("connection_count")).alias("peak_connections"),
            F.max(when_overloaded("queue")).alias("peak_queue"),
        )
        .filter("polls > 0")
    )
    enriched = spread_join(
        episodes, servers.select("server_id", "server_name"), "server_id", "left"
    )
    return enriched.select(
        "first_poll_id", "server_id", "server_name", *episodes.columns[3:]
    )


def with_traffic(episodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``requests`` and ``clients`` counts and the most frequent client and URI to each episode.

    Requests are joined on server and day, so each is compared only with the episodes that overlap that day.
    Intermediate results are staged.
    """
    episodes = staged(episodes)
    requests = requests.select(
        F.lower("host").alias("server"), "ts", "client_ip", "uri"
    )
    requests = staged(requests).withColumn("day", period_number("ts", DAY))
    log_ranges = requests.groupBy("server").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    start_day = F.greatest(period_number("started", DAY), "first_day")
    end_day = F.least(period_number("ended", DAY), "last_day")
    episode_days = (
        spread_join(
            episodes.withColumn("server", F.lower("server_name")), log_ranges, "server"
        )
        .filter(start_day <= end_day)
        .select(
            "first_poll_id",
            "server",
            "started",
            "ended",
            F.explode(F.sequence(start_day, end_day)).alias("day"),
        )
    )
    dimensions = F.create_map(F.lit("client"), "client_ip", F.lit("uri"), "uri")
    counts = (
        spread_join(requests, episode_days, ["server", "day"])
        .filter("ts >= started AND (ended IS NULL OR ts < ended)")
        .select("first_poll_id", F.explode(dimensions).alias("subject", "value"))
        .groupBy("first_poll_id", "subject", "value")
        .count()
    )

    def get_most_frequent(dimension: str) -> Column:
        has_value = (F.col("subject") == dimension) & F.isnotnull("value")
        return F.min(
            F.when(has_value, F.struct((-F.col("count")).alias("negated"), "value"))
        )

    traffic = counts.groupBy("first_poll_id").agg(
        F.sum(F.expr("if(subject = 'client', count, 0)")).alias("requests"),
        F.count_if(F.expr("subject = 'client' AND value IS NOT NULL")).alias("clients"),
        get_most_frequent("client")["value"].alias("top_client"),
        (-get_most_frequent("client")["negated"]).alias("top_client_requests"),
        get_most_frequent("uri")["value"].alias("top_uri"),
    )
    return episodes.join(traffic, "first_poll_id", "left").fillna(
        0, ["requests", "clients", "top_client_requests"]
    )
