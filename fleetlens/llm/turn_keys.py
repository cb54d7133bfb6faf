"""Encode conversations as bounded-length keys built from fixed-width turn ids.

Each conversation is split into *bands* with a fixed number of turns; only the last is shorter, and it may be empty.
Most conversations fit in one band. A band key is a header as wide as a turn id, followed by the band's turn ids.
The header holds the id of the band's start node (its *origin*) and the band index.

The id of each later node in the band is the origin id XORed with a digest of the band index and the turns up to that
node. A conversation's origins can therefore be derived from one digest per band, so no task needs all its turns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import spread_join
from fleetlens.operators.numbering import numbered
from fleetlens.sources.scratch import staged, store_and_count

# A turn id is the truncated SHA-256 of the turn's role and text, followed by its size.
DIGEST_BYTES, NUMBER_BYTES = 16, 4
TURN_BYTES = DIGEST_BYTES + NUMBER_BYTES
ROOT = bytes(DIGEST_BYTES)
BAND_COLUMNS = ["conv_id", "band"]


def build_band_keys(
    turns: DataFrame,
    conversations: DataFrame | None,
    size: Column | None,
    band_turns: int,
) -> DataFrame:
    """Build a ``key`` per ``conv_id`` and ``band``. The last band also has its final node id in ``ends_at``."""
    turn_ids = staged(_turn_ids(turns, conversations, size))
    turn_counts = turn_ids.groupBy("conv_id").agg(F.count("turn_id").alias("n_turns"))
    long_convs, long_count = store_and_count(
        staged, turn_counts.filter(F.col("n_turns") >= band_turns)
    )
    short_conv_turns = (
        spread_join(turn_ids, long_convs, "conv_id", "anti") if long_count else turn_ids
    )
    bands = _concat_turn_ids(short_conv_turns.withColumn("band", F.lit(0))).withColumns(
        {"origin": F.lit(ROOT), "node": _band_xor_delta()}
    )
    if long_count:
        bands = bands.unionByName(
            _chain_bands(
                staged(
                    _concat_turn_ids(
                        _split_into_bands(turn_ids, long_convs, band_turns)
                    )
                )
            )
        )
    key = F.concat("origin", _big_endian(F.col("band"), NUMBER_BYTES), "turns")
    is_last = F.length("turns") < band_turns * TURN_BYTES
    return bands.select(
        *BAND_COLUMNS, key.alias("key"), F.when(is_last, F.col("node")).alias("ends_at")
    )


def _turn_ids(
    turns: DataFrame, conversations: DataFrame | None, size: Column | None
) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    size = F.length(text) if size is None else F.greatest(size.cast("int"), F.lit(0))
    turn_id = F.concat(
        _digest(F.concat_ws(":", F.length(role), role, text)),
        _big_endian(size, NUMBER_BYTES),
    )
    df = turns.select(F.col("conv_id").cast("long"), "turn", turn_id.alias("turn_id"))
    if conversations is not None:
        df = df.unionByName(
            conversations.select(F.col("conv_id").cast("long")),
            allowMissingColumns=True,
        )
    return df.dropna(subset="conv_id").withColumn(
        "row", F.monotonically_increasing_id()
    )


def _split_into_bands(
    turn_ids: DataFrame, long_convs: DataFrame, band_turns: int
) -> DataFrame:
    """Assign a ``band`` to each turn of ``long_convs`` and add a placeholder row to each conversation's last band.

    Turns are numbered in one global sort, with ``row`` as a tiebreaker so even duplicate turns spread across tasks.
    """
    long_conv_turns = spread_join(
        turn_ids.dropna(subset="turn_id"), long_convs, "conv_id", "semi"
    )
    indexed = numbered(
        long_conv_turns, "place", "conv_id", F.asc_nulls_first("turn"), "turn_id", "row"
    )
    offsets = indexed.groupBy("conv_id").agg(F.min("place").alias("first"))
    banded = spread_join(indexed, offsets, "conv_id").withColumn(
        "band", F.expr(f"(place - first) div {band_turns}")
    )
    return banded.unionByName(
        long_convs.selectExpr("conv_id", f"n_turns div {band_turns} AS band"),
        allowMissingColumns=True,
    )


def _concat_turn_ids(turn_ids: DataFrame) -> DataFrame:
    """Concatenate each band's turn ids, in order, into ``turns``."""
    concat_sql = "coalesce(listagg(turn_id) WITHIN GROUP (ORDER BY turn NULLS FIRST, turn_id), X'') AS turns"
    return turn_ids.groupBy(*BAND_COLUMNS).agg(F.expr(concat_sql))


def _chain_bands(bands: DataFrame) -> DataFrame:
    """Add each band's ``origin`` and last ``node``. The running XOR is computed in two 64-bit halves."""
    offsets = {"high": 1, "low": 9}
    window = Window.partitionBy("conv_id").orderBy("band")
    halves = [
        F.conv(F.hex(_band_xor_delta().substr(pos, 8)), 16, -10)
        .cast("long")
        .alias(half)
        for half, pos in offsets.items()
    ]
    node = F.concat(*(_big_endian(F.bit_xor(half).over(window), 8) for half in offsets))
    nodes = bands.select(*BAND_COLUMNS, *halves).select(
        *BAND_COLUMNS, node.alias("node")
    )
    return bands.join(
        nodes.withColumn("origin", F.coalesce(F.lag("node").over(window), F.lit(ROOT))),
        BAND_COLUMNS,
    )


def _band_xor_delta() -> Column:
    """Return the XOR of a band's origin id and its last node id."""
    digest = _digest(F.concat(_big_endian(F.col("band"), NUMBER_BYTES), "turns"))
    return F.when(F.length("turns") > 0, digest).otherwise(F.lit(ROOT))


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256)).substr(1, DIGEST_BYTES)


def _big_endian(number: Column, width: int) -> Column:
    return F.unhex(F.lpad(F.hex(number), 2 * width, "0"))
