import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from fleetlens.llm import jobs, simhash
from tests.llm.corpora import documents, prose, reference_connected_components
from tests.support import rows, read_stored_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_simhash_components(
    fingerprints: dict[int, int], radius: int = 4
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(list(fingerprints), edges)


def test_masks_cover_every_four_bit_difference():
    bits = np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    differences = np.bitwise_or.reduce(bits, axis=1)
    masks = simhash.build_covering_masks(simhash.ALL_BITS, 4)
    assert (
        len(masks) == 31
        and np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    )
    for mask in masks:
        secondary_masks = simhash.build_covering_masks(simhash.ALL_BITS & ~mask, 4)
        assert (
            mask.bit_count() >= 32
            and min(
                (mask | secondary_mask).bit_count()
                for secondary_mask in secondary_masks
            )
            >= 48
        )


@pytest.mark.parametrize("radius", range(simhash.MAX_RADIUS + 1))
def test_masks_cover_every_radius(radius):
    rng = random.Random(radius)
    masks = simhash.build_covering_masks(simhash.ALL_BITS, radius)
    for _ in range(300):
        difference = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not mask & difference for mask in masks)


@pytest.mark.parametrize("crowded_above", [8, 2048])
def test_spanning_links_preserve_components_in_dense_clusters_and_chains(
    spark, crowded_above
):
    rng = random.Random(1)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    cluster_centre, chain = rng.getrandbits(64), [0]
    for step in range(150):
        chain.append(flip_random_bits(chain[-1], 5 if step % 10 == 0 else 4))
    fingerprints = {
        value - 2**63
        for value in (
            *chain,
            *(flip_random_bits(cluster_centre, rng.randint(1, 6)) for _ in range(450)),
        )
    }
    nodes_df = spark.createDataFrame(pa.table({"node": sorted(fingerprints)}))
    edges = set(rows(simhash.find_spanning_links(nodes_df, 4, crowded_above)))
    assert reference_connected_components(
        list(fingerprints), list(edges)
    ) == reference_simhash_components({value: value for value in fingerprints})


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 120_000)
    texts = [
        None,
        "",
        " \x0b\n",
        "One",
        "one  TWO\tthree",
        "a b c d",
        "a b c d e",
        "É\xa0x\x1cy",
        long_text,
    ]
    texts += [long_text + " more", "a" + " " * 600_000 + "b", *[prose(2)] * 30]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_simhash_components(fingerprints).items()
    ]
    actual = rows(
        simhash.near_duplicates(
            documents(spark, [*texts, "", "One"], [*fingerprints, None, 3])
        )
    )
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ] == [
        (None, 0, 0),
        *sorted([*expected, expected[3]]),
    ]
    assert expected[9][2] == 8 and not rows(
        simhash.near_duplicates(documents(spark, []))
    )


def test_job_matches_all_pairs_comparison(spark, small_fleet):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_stored_rows(small_fleet, "documents")
    }
    components = reference_simhash_components(fingerprints)
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in components.items()
    )
    assert rows(jobs.simhash_duplicates(spark, small_fleet)) == expected
