from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetlens.sources.scratch import staged
from tests.llm.corpora import (
    document_table,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

CLEAN_DOC_IDS = list(range(60))
JUNK_DOC_IDS = list(range(60, 80))
SHOUTED_COPY, LONG, NEAR_COPY, NULL_TEXT, EMPTY_TEXT = range(80, 85)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    # Synthetic text, with some documents deliberately corrupted.
    texts = [
        *map(prose, CLEAN_DOC_IDS),
        *(prose(doc_id).replace(" ", "### ") for doc_id in JUNK_DOC_IDS),
    ]
    long_text = prose(LONG, 100_000)
    texts += [
        texts[0][:2].upper() + texts[0][2:],
        long_text,
        f"{long_text} Ka.",
        None,
        "",
        prose(99),
    ]
    sources = [("web", "web", "books", None)[i % 4] for i in range(len(texts))]
    quality_labels = pa.table(
        {
            "doc_id": CLEAN_DOC_IDS + JUNK_DOC_IDS,
            "quality": [1] * len(CLEAN_DOC_IDS) + [0] * len(JUNK_DOC_IDS),
        }
    )
    table = document_table(texts, [*range(len(texts) - 1), None], source=sources)
    with_duplicate = pa.concat_tables([table, table[5:6]])
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=with_duplicate,
        labels=quality_labels,
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus}/documents.parquet")
    )
    columns = docs_df.columns
    input_rows = set(rows(docs_df))
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = staged(stage(spark, docs_df, corpus))
        assert docs_df.columns == columns and set(rows(docs_df)) <= input_rows
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id"))
        )
    quality_filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert quality_filtered == Counter(
        [*CLEAN_DOC_IDS, 5, SHOUTED_COPY, LONG, NEAR_COPY]
    )
    assert quality_filtered - exact_deduped == {
        0: 1
    } and exact_deduped - near_deduped == {NEAR_COPY: 1}
    assert mixed.keys() < near_deduped.keys() and max(mixed.values()) > 2

    tokens = rows(corpus_pipeline.run(spark, corpus), "doc_id", "n_tokens", "ids")
    assert Counter(doc_id for doc_id, _, _ in tokens) == mixed and all(
        0 < size == len(ids) for _, size, ids in tokens
    )


def test_empty_input_returns_no_rows(spark, corpus, tmp_path):
    tables = {
        name: pq.read_table(f"{corpus}/{name}.parquet")[:0]
        for name in ("documents", "labels")
    }
    assert not rows(corpus_pipeline.run(spark, write_corpus(tmp_path, **tables)))
