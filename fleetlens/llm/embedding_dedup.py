"""Near-duplicate embedding detection using collision counting, verified by exact cosine similarity.

Identical vectors are deduplicated into one node with a copy count. Collisions are counted in tiles of bounded
size, and each tile returns link counts and a spanning forest instead of individual pairs.

A window covers a fixed fraction of all vectors, so collision counting alone would be quadratic in a label's size.
A label too large for one tile is therefore partitioned into ``regions``, which replicates each vector a few times
in the shuffle. Finer bucketing needs no shuffle: a tile hashes its vectors into cells by the signs of additional
projections, using enough hash tables to meet the recall target, and counts collisions within each cell. A region
that is still too large, or contains a dense cluster of near-duplicates, is split into blocks. Each pair of blocks
forms a tile, so no candidates are dropped to meet a size limit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from fleetlens.llm.batches import slice_batch
from fleetlens.llm.collision_counting import CollisionTest
from fleetlens.llm.components import union_components, with_component_id
from fleetlens.llm.regions import Regions, calibrate_regions, shares_earlier_region
from fleetlens.operators.joins import spread_join
from fleetlens.sources.scratch import staged

# Fraction of the false-negative budget given to the collision test. Regions and cells split the rest equally.
TEST_MISS_RATE_SHARE = 0.01
# Approximate limit on values per tile. Short vectors count as a minimum size to cover window and cell overhead.
TILE_VALUES = 1 << 23
MIN_VALUES_PER_VECTOR = 64
# Vectors that share this many sign bits are treated as a dense cluster when estimating a region's cost.
DENSE_CELL_BITS = 16
# Adding a vector to one more hash table costs about as much as this many pairwise comparisons.
PAIRS_PER_TABLE_ENTRY = 300
MAX_CELL_BITS = 30
# Number of values gathered per chunk for dot products.
CHUNK_VALUES = 1 << 18


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.9999,
    projections: int = 64,
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Rows with the same label and vector length
    are linked if their cosine similarity, in double precision, is at least ``min_cosine``. There are no false
    positives, and each matching pair is found with probability at least ``recall``, regardless of input size.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in the connected
    component, and the row with that id is ``kept``.

    A row has no links if its id or label is null, or its vector is null, empty or zero or contains a null or
    non-finite value. A row with a null id has a null component and is not kept. Duplicate rows link to each
    other and are all returned. Other columns are ignored, empty input returns no rows, and vectors may have
    any length. ``block_size`` is the approximate number of vectors per block from one dense cluster.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    collision_test = CollisionTest.calibrated(
        min_cosine, (1 - recall) * TEST_MISS_RATE_SHARE, projections, seed
    )
    miss_rate = (1 - recall) * (1 - TEST_MISS_RATE_SHARE) / 2
    search = _Search(
        min_cosine, miss_rate, collision_test, calibrate_regions(min_cosine, miss_rate)
    )

    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 224))
    node_id = F.when(_is_valid_vector(), digest).alias("node")
    row_id = F.monotonically_increasing_id().alias("row")
    rows = staged(vectors.select("vec_id", "label", "embedding", node_id, row_id))
    valid_rows = rows.filter(F.col("node").isNotNull())
    node_aggs = (
        F.min("vec_id").alias("first_id"),
        F.min("row").alias("first_row"),
        F.count("*").alias("copies"),
    )
    nodes = staged(valid_rows.groupBy("node").agg(*node_aggs))
    duplicate_nodes = staged(nodes.filter("copies > 1").drop("first_id"))
    deduplicated = spread_join(valid_rows, duplicate_nodes, "node", "left").filter(
        "copies IS NULL OR row = first_row"
    )
    tile_results = staged(
        _tile_results(deduplicated.fillna({"copies": 1}), search, block_size)
    )
    edges = tile_results.select(
        F.col("node").alias("source"), F.col("root").alias("target")
    )
    components = with_component_id(nodes.drop("first_row"), edges).join(
        tile_results.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    valid_results = spread_join(valid_rows, components, "node").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid_results = rows.filter(F.col("node").isNull()).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(False))
    )


def plan_cells(size: int, min_cosine: float, miss_rate: float) -> tuple[int, int]:
    """Return the cheapest (bits per cell, number of tables) with a false-negative rate of at most ``miss_rate``."""
    collision_prob = 1 - math.acos(min_cosine) / math.pi
    plans = [(0, 1)] + [
        (bits, math.ceil(math.log(miss_rate) / math.log1p(-(collision_prob**bits))))
        for bits in range(1, MAX_CELL_BITS + 1)
    ]
    return min(
        plans, key=lambda plan: plan[1] * (size / 2 ** plan[0] + PAIRS_PER_TABLE_ENTRY)
    )


def plan_regions(size: int, length: int, choices: list[Regions]) -> Regions:
    """Return the plan that sends each of ``size`` vectors to the fewest tiles, among those whose axes fit in a task."""
    n_tiles = size * max(length, MIN_VALUES_PER_VECTOR) / TILE_VALUES
    feasible_plans = [
        plan
        for plan in choices
        if plan.levels * plan.directions * length <= TILE_VALUES
    ]
    return min(
        feasible_plans,
        key=lambda plan: plan.per_vector
        * max(1, math.ceil(2 * n_tiles * plan.share) - 1),
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: ~F.isnan(value) & (F.abs(value) < math.inf)
    )
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return (
        has_id_and_label & is_finite & F.exists("embedding", lambda value: value != 0)
    )


def _tile_results(nodes: DataFrame, search: "_Search", block_size: int) -> DataFrame:
    """Return the linked row count (``links``) and component ``root`` for each linked ``node`` in each tile."""
    group_key = F.struct("label", F.size("embedding").alias("length")).alias("family")
    nodes = nodes.select("node", "copies", "embedding", group_key)
    group_sizes = staged(
        nodes.groupBy("family").agg(F.count("*").alias("peers")).filter("peers > 1")
    )
    with_sizes = spread_join(nodes, group_sizes, "family")
    region_fields = DataType.fromDDL(
        "crowd int, region array<long>, earlier array<array<int>>"
    )
    with_regions = with_sizes.mapInArrow(
        search.add_regions, StructType([*with_sizes.schema, *region_fields])
    ).select(*nodes.columns, "crowd", F.inline(F.arrays_zip("region", "earlier")))

    region_keys = ["family", "region"]
    blocks_for_memory = (
        2
        * F.sum("count")
        * F.greatest("family.length", F.lit(MIN_VALUES_PER_VECTOR))
        / TILE_VALUES
    )
    blocks_for_compute = F.sqrt(F.sum(F.pow("count", 2))) / block_size
    n_blocks = (
        F.ceil(F.greatest(blocks_for_memory, blocks_for_compute))
        .cast("int")
        .alias("blocks")
    )
    oversized_regions = staged(
        with_regions.groupBy(*region_keys, "crowd")
        .count()
        .groupBy(*region_keys)
        .agg(n_blocks)
        .filter("blocks > 2")
    )
    return (
        spread_join(with_regions, oversized_regions, region_keys, "left")
        .fillna({"blocks": 2})
        .withColumn("block", F.pmod(F.hash("node"), "blocks"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)))
        .withColumn("partner", (F.col("block") + F.col("step")) % F.col("blocks"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("crowd", "blocks", "partner")
        .groupBy(*region_keys, "low", "high")
        .applyInArrow(
            lambda tile: search.link_tile(tile), "node binary, links long, root binary"
        )
    )


@dataclass(frozen=True)
class _Search:
    min_cosine: float
    cell_miss_rate: float
    test: CollisionTest
    region_choices: list[Regions]

    def add_regions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append each vector's dense-cluster hash (``crowd``), regions and earlier region choices.

        Vectors with the same group size and length are projected together.
        """
        for batch in batches:
            shapes = np.column_stack(
                [batch["peers"], pc.list_value_length(batch["embedding"])]
            )
            for group_size, length in np.unique(shapes, axis=0).tolist():
                plan = plan_regions(group_size, length, self.region_choices)
                axes = plan.axes(length, self.test.seed)
                hyperplanes = np.random.default_rng(
                    [self.test.seed, 3]
                ).standard_normal((length, DENSE_CELL_BITS))
                matching_rows = batch.filter(
                    (shapes == (group_size, length)).all(axis=1)
                )
                row_width = (
                    length + axes.shape[1] + plan.per_vector * plan.levels * plan.picks
                )
                for chunk in slice_batch(
                    matching_rows,
                    pa.repeat(row_width, len(matching_rows)),
                    8 * CHUNK_VALUES,
                ):
                    matrix = _to_scaled_matrix(chunk["embedding"])
                    regions, earlier = plan.place(matrix @ axes)
                    new_columns = [
                        pa.array(_compute_sign_bits(matrix, hyperplanes)),
                        _to_nested_array(regions),
                        _to_nested_array(earlier),
                    ]
                    yield pa.record_batch(
                        [*chunk.columns, *new_columns],
                        [*chunk.schema.names, "crowd", "region", "earlier"],
                    )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compute link counts and component roots for a tile of two blocks.

        To avoid double counting, a pair is counted only in its first shared region. A pair within one block is
        counted only in the tile that combines that block with the next.
        """
        # Sorting makes the smallest node the root, so a component contained in one tile needs no further merging.
        tile = tile.sort_by("node")
        matrix = _to_scaled_matrix(tile["embedding"])
        norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
        copies, block, step = (
            tile[name].to_numpy() for name in ("copies", "block", "step")
        )
        earlier = pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(tile), -1)
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        chunk_size = 1 + CHUNK_VALUES // (matrix.shape[1] + earlier.shape[1] ** 2)
        for pairs in _rebatch_pairs(
            self._candidates(matrix / norms[:, None]), chunk_size
        ):
            left, right = pairs[
                :, (block[pairs[0]] != block[pairs[1]]) | (step[pairs[0]] == 1)
            ]
            cosine = np.einsum("ij,ij->i", matrix[left], matrix[right]) / (
                norms[left] * norms[right]
            )
            is_link = (cosine >= self.min_cosine) & ~shares_earlier_region(
                earlier[left], earlier[right]
            )
            left, right = left[is_link], right[is_link]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_components(roots, left, right)
        return pa.table(
            {
                "node": tile["node"],
                "links": link_counts,
                "root": tile["node"].take(roots),
            }
        ).filter(link_counts > 0)

    def _candidates(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield pairs that pass the collision test, each from the first hash table in which they share a cell."""
        windows = self.test.windows(unit_vectors)
        bits, n_tables = plan_cells(
            len(unit_vectors), self.min_cosine, self.cell_miss_rate
        )
        rng = np.random.default_rng([self.test.seed, 1])
        cells = np.array(
            [
                _compute_sign_bits(
                    unit_vectors, rng.standard_normal((unit_vectors.shape[1], bits))
                )
                for _ in range(n_tables)
            ]
        )
        if (
            sum(
                (np.unique(cell_ids, return_counts=True)[1] ** 2).sum()
                for cell_ids in cells
            )
            >= len(unit_vectors) ** 2
        ):
            # A dense cluster shares a cell in every table, so a single pass over the whole tile is cheaper.
            cells = np.zeros_like(cells[:1])
        for table_index, cell_ids in enumerate(cells):
            order = np.argsort(cell_ids, kind="stable")
            cell_members = np.split(order, np.flatnonzero(np.diff(cell_ids[order])) + 1)
            candidates = (
                pairs
                for members in cell_members
                if len(members) > 1
                for pairs in windows.candidates(members)
            )
            for pairs in _rebatch_pairs(candidates, CHUNK_VALUES):
                for previous_cell_ids in cells[:table_index]:
                    pairs = pairs[
                        :, previous_cell_ids[pairs[0]] != previous_cell_ids[pairs[1]]
                    ]
                yield pairs


def _compute_sign_bits(matrix: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
    """Pack the signs of each row's projections into an integer, one bit per hyperplane."""
    return ((matrix @ hyperplanes > 0) @ (1 << np.arange(hyperplanes.shape[1]))).astype(
        np.int32
    )


def _rebatch_pairs(
    pair_batches: Iterator[np.ndarray], size: int
) -> Iterator[np.ndarray]:
    """Rebatch arrays of shape (2, n) into batches of ``size`` pairs. The last batch may be smaller."""
    pending, count = [], 0
    for batch in pair_batches:
        pending.append(batch)
        count += batch.shape[1]
        if count >= size:
            *full_batches, remainder = np.split(
                np.hstack(pending), range(size, count + 1, size), axis=1
            )
            yield from full_batches
            pending, count = [remainder], remainder.shape[1]
    if count:
        yield np.hstack(pending)


def _to_nested_array(values: np.ndarray) -> pa.Array:
    """Convert a multidimensional NumPy array to an Arrow array of nested lists."""
    if values.ndim == 1:
        return pa.array(values)
    n_rows, length, *inner_shape = values.shape
    offsets = pa.array(np.arange(n_rows + 1) * length, pa.int32())
    return pa.ListArray.from_arrays(
        offsets, _to_nested_array(values.reshape(n_rows * length, *inner_shape))
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, each scaled by a power of two so squaring cannot overflow."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )
