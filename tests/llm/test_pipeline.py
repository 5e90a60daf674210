"""Tests for the document-to-sequence pipeline, with an injected test case for each stage."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from rentmart.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, SCHEMA, make_documents_df, prose
from tests.llm.test_quality_classifier import LABEL_SCHEMA, make_text
from tests.support.comparison import collect_sorted_rows

LEAKED_TEXT = prose(500, 20)
INJECTED_DOCUMENTS = [
    (1001, prose(1001, 80).upper().replace(" ", "!! ")),
    (1002, f"{prose(1002, 70)} {prose(1, 15)} {prose(1, 15)}"),
    (1003, make_text(0).replace(", ", ",  ")),
    (1004, f"{prose(1004, 60)} {LEAKED_TEXT}"),
    (1005, None),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            [(n, make_text(n)) for n in range(200)] + INJECTED_DOCUMENTS,
            SCHEMA,
        ),
        "labels": ([(n, 1 - n % 2) for n in range(200)], LABEL_SCHEMA),
        "benchmark": ([(1, LEAKED_TEXT)], "item_id long, text string"),
    }
    for name, rows_and_schema in tables.items():
        pq.write_table(
            create_literal_df(spark, *rows_and_schema).toArrow(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_packs_only_clean_documents(spark, corpus):
    packed_ids = {
        doc_id
        for (ids,) in collect_sorted_rows(run(spark, corpus), "doc_ids")
        for doc_id in ids
    }
    assert packed_ids == set(range(0, 200, 2))


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, name, stage):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result = stage(spark, docs, corpus)
    if name == STAGES[-1][0]:
        packed_ids = {
            doc_id
            for row in result.select("doc_ids").collect()
            for doc_id in row.doc_ids
        }
        assert packed_ids == {doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS}
    else:
        assert result.columns == docs.columns
        assert (
            EDGE_CASE_DOCUMENTS[7]
            in set(collect_sorted_rows(result, "doc_id", "text"))
            <= set(EDGE_CASE_DOCUMENTS)
        )
    assert stage(spark, make_documents_df(spark, []), corpus).isEmpty()
