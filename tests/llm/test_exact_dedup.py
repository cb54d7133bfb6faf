import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import jobs
from fleetlens.llm.definitions import EXACT_DUPLICATES_SQL
from fleetlens.llm.exact_dedup import find_exact_duplicates
from fleetlens.llm.patricia import PatriciaTrie
from tests.llm.corpora import document_table, documents, write_corpus
from tests.support import assert_same_rows, database, rows

KEYS = st.lists(st.text("ab\x00", max_size=6).map(str.encode), max_size=40)


@settings(max_examples=300, deadline=None, database=None)
@given(keys=KEYS, spill_every=st.none() | st.integers(1, 5))
def test_trie_groups_equal_strings_with_or_without_spilling(keys, spill_every):
    trie, terminals, expected = PatriciaTrie(), [], defaultdict(list)
    for index, key in enumerate(sorted(keys) if spill_every else keys):
        trie.insert(key, -index, copies=2)
        expected[key].append(-index)
        if spill_every and index % spill_every == 0:
            terminals += trie.spill_before(key)
            assert len(terminals) == len(expected) - 1
    actual = [
        (node.key, node.identifiers, node.smallest, node.copies)
        for node in (*terminals, *trie.spill_all())
    ]
    assert sorted(actual) == sorted(
        (key, ids, min(ids), 2 * len(ids)) for key, ids in expected.items()
    )
    assert trie.size == 0


@pytest.mark.parametrize("trie_bytes", [1, 5000, 32 << 20])
def test_result_is_independent_of_memory_budget(spark, tmp_path, trie_bytes):
    rng = random.Random(1)
    long_text = "Word " * 400_000
    texts = [
        None,
        "",
        " ",
        "É",
        "é",
        "K",
        "k",
        "K",
        "a\x00",
        "a",
        long_text,
        long_text.lower(),
        long_text + ".",
    ]
    texts += [
        "Hot text" if rng.random() < 0.4 else "".join(rng.choices("abAB", k=6))
        for _ in range(600)
    ]
    expected = database(write_corpus(tmp_path, documents=document_table(texts))).sql(
        EXACT_DUPLICATES_SQL
    )
    actual = find_exact_duplicates(
        documents(spark, texts),
        fold_case=True,
        keep_largest_id=True,
        trie_bytes=trie_bytes,
    )
    assert_same_rows(actual, expected.to_arrow_table())


def test_handles_null_boundary_and_duplicate_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    docs_df = documents(
        spark,
        ["a", "b", "b", "A", "a", "b", "c", "a", "b"],
        [max_id, 5, 5, 1, min_id, 5, None, None, 5],
    )
    assert rows(find_exact_duplicates(docs_df).drop("text_sha256")) == [
        (None, None, 1, False),
        (None, min_id, 3, False),
        (min_id, min_id, 3, True),
        (1, 1, 1, True),
        *[(5, 5, 4, True)] * 4,
        (max_id, min_id, 3, False),
    ]
    assert (max_id, max_id, 3, True, sha256(b"a").hexdigest()) in rows(
        find_exact_duplicates(docs_df, keep_largest_id=True)
    )
    assert not rows(find_exact_duplicates(documents(spark, [])))


def test_job_matches_reference_sql(spark, small_fleet):
    expected = database(small_fleet).sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert False in expected["kept"].to_pylist()
    assert_same_rows(jobs.exact_duplicates(spark, small_fleet), expected)
