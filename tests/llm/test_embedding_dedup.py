import math

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import embedding_dedup, jobs
from fleetlens.llm.collision_counting import CollisionTest
from fleetlens.llm.definitions import EMBEDDING_DUPLICATES_SQL
from fleetlens.llm.regions import (
    Regions,
    calibrate_regions,
    shares_earlier_region,
    build_miss_probability,
)
from tests.llm.corpora import with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, database, rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def embedding_table(
    vectors: list,
    labels: list,
    ids: list | None = None,
    kind: pa.DataType | None = None,
) -> pa.Table:
    vec_ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    embeddings = pa.array(vectors, pa.list_(kind or pa.float32()))
    return pa.table(
        {
            "vec_id": vec_ids,
            "embedding": embeddings,
            "label": pa.array(labels, pa.int32()),
        }
    )


@pytest.mark.parametrize("miss_rate", [0.1, 1e-6])
def test_collision_counting_meets_target_recall_and_prunes_dissimilar_pairs(miss_rate):
    rng = np.random.default_rng(1)
    queries = l2_normalize(rng.normal(size=(1500, 256)))
    collision_test = CollisionTest.calibrated(0.93, miss_rate, 64, seed=0)
    windows = collision_test.windows(
        np.vstack([queries, rotate_to_cosine(queries, 0.93, rng)])
    )
    pairs = np.hstack(list(windows.candidates(np.arange(3000))))
    query_ids, neighbor_ids = pairs[:, (pairs[0] < 1500) & (pairs[1] >= 1500)] % 1500
    assert np.count_nonzero(query_ids == neighbor_ids) >= 1500 * (1 - miss_rate)
    assert np.count_nonzero(query_ids != neighbor_ids) < 1e-4 * 1500**2


def test_cell_plan_avoids_all_pairs_cost_for_large_label():
    assert embedding_dedup.plan_cells(1000, 0.93, 1e-4) == (0, 1)
    n_bits, n_tables = embedding_dedup.plan_cells(10**9, 0.93, 1e-4)
    assert (
        n_tables / 2**n_bits < 1e-4
        and (1 - (1 - math.acos(0.93) / math.pi) ** n_bits) ** n_tables <= 1e-4
    )


@pytest.mark.parametrize(
    ("cosine", "directions", "picks"),
    [(0.93, 64, 1), (0.93, 512, 3), (0.98, 32, 2), (0.5, 32, 6)],
)
def test_miss_probability_matches_monte_carlo_estimate(cosine, directions, picks):
    left, noise = np.random.default_rng(3).normal(size=(2, 20_000, directions))
    right = cosine * left + math.sqrt(1 - cosine**2) * noise
    top_k_masks = [
        projections >= np.sort(projections)[:, [-picks]]
        for projections in (left, right)
    ]
    estimate = np.mean(~(top_k_masks[0] & top_k_masks[1]).any(axis=1))
    assert build_miss_probability(cosine)(directions, picks) == pytest.approx(
        estimate, abs=4 * math.sqrt(estimate / 20_000)
    )


@pytest.mark.parametrize("plan", [Regions(), Regions(1, 16, 4), Regions(2, 8, 3)])
def test_pair_is_counted_once_across_shared_regions(plan):
    regions, earlier = plan.place(
        np.random.default_rng(4).normal(size=(40, 6)) @ plan.axes(6, seed=0)
    )
    for left, right in zip(*np.triu_indices(40, 1), strict=True):
        shared, left_idx, right_idx = np.intersect1d(
            regions[left], regions[right], return_indices=True
        )
        assert np.count_nonzero(
            ~shares_earlier_region(earlier[left, left_idx], earlier[right, right_idx])
        ) == min(len(shared), 1)


def test_region_plan_limits_shuffle_replication_for_large_label():
    candidate_plans = calibrate_regions(0.93, 5e-5)
    assert embedding_dedup.plan_regions(100_000, 64, candidate_plans) == Regions()
    plan = embedding_dedup.plan_regions(10**8, 64, candidate_plans)
    assert 10**8 * 64 * plan.share <= embedding_dedup.TILE_VALUES
    assert plan.per_vector < embedding_dedup.plan_cells(10**8, 0.93, 1e-4)[1] / 8


@pytest.mark.parametrize(
    ("block_size", "table_cost", "tile_vectors"),
    [
        (2048, 1000, 1000),
        (60, 1000, 1000),
        (60, 10, 1000),
        (8, 10, 1000),
        (2048, 10, 16),
    ],
)
def test_near_duplicates_match_brute_force_with_regions_tiles_and_cells(
    spark, tmp_path, monkeypatch, block_size, table_cost, tile_vectors
):
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", tile_vectors * 64)
    assert (
        embedding_dedup.plan_regions(300, 32, calibrate_regions(0.93, 5e-5)).levels > 0
    ) == (tile_vectors == 16)
    monkeypatch.setattr(embedding_dedup, "PAIRS_PER_TABLE_ENTRY", table_cost)
    assert (embedding_dedup.plan_cells(300, 0.93, 1e-4)[1] > 1) == (table_cost == 10)
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(60, 32)))
    chain = [l2_normalize(rng.normal(size=32))]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.94, rng))
    cluster = rotate_to_cosine(np.tile(originals[0], (120, 1)), 0.965, rng)
    vectors = [
        *originals,
        *rotate_to_cosine(originals, 0.9301, rng) * 7,
        *rotate_to_cosine(originals, 0.9299, rng),
        *chain,
        *cluster,
        *cluster[:20],
    ]
    table = embedding_table(
        [list(vector) for vector in (*vectors, *chain)],
        [1] * len(vectors) + [2] * len(chain),
    )
    expected = (
        database(write_corpus(tmp_path, embeddings=table))
        .sql(EMBEDDING_DUPLICATES_SQL)
        .to_arrow_table()
    )
    assert_same_rows(
        embedding_dedup.find_near_duplicates(
            spark.createDataFrame(table), block_size=block_size
        ),
        expected,
    )


def test_known_duplicate_pairs_are_linked_once_when_label_exceeds_tile_size(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", 1500 * 64)
    monkeypatch.setattr(embedding_dedup, "PAIRS_PER_TABLE_ENTRY", 30)
    rng = np.random.default_rng(5)
    originals = l2_normalize(rng.normal(size=(5000, 64)))
    table = embedding_table(
        [*originals, *rotate_to_cosine(originals, 0.931, rng)],
        [1] * 10_000,
        kind=pa.float64(),
    )
    linked = rows(
        embedding_dedup.find_near_duplicates(
            spark.createDataFrame(table), recall=0.95
        ).filter("n_links > 0")
    )
    assert len(linked) >= 9500
    assert all(row == (row[0], 1, row[0] % 5000, row[0] < 5000) for row in linked)


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid = [
        [1.0, 0.0],
        [1e300, 1e298],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        *[[1.0, 0.0]] * 3,
        *[[0.0, 1.0]] * 2,
    ]
    ids = [*range(18), None, 19, 19]
    labels = [1] * 16 + [None, None, 1, 1, 1]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            embedding_table([*invalid, *valid], labels, ids, pa.float64())
        )
    )
    assert rows(embedding_dedup.find_near_duplicates(vectors_df)) == [
        (None, 0, None, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 2, 12, vec_id == 12) for vec_id in range(12, 15)),
        *((vec_id, 0, vec_id, True) for vec_id in range(15, 18)),
        *[(19, 1, 19, True)] * 2,
    ]
    assert not rows(embedding_dedup.find_near_duplicates(vectors_df.limit(0)))


def test_job_matches_reference_sql(spark, small_fleet):
    expected = database(small_fleet).sql(EMBEDDING_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(jobs.embedding_duplicates(spark, small_fleet), expected)
