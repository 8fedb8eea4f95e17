from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallycast.llm.documents import document_id, filter_documents, text_hash
from tallycast.operators.lookup import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from tests.llm.corpus import collect_row_counts, documents, make_edge_case_rows
from tests.support import get_executed_plan


def build_verdicts(docs, keep_condition):
    return docs.select(document_id(), text_hash(), keep_condition.alias("kept"))


@pytest.mark.parametrize("once", [False, True])
@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, 0])
def test_filters_edge_case_rows_with_broadcast_or_shuffle_join(
    spark, setting, broadcast_bytes, once
):
    setting(BROADCAST_SETTING, broadcast_bytes)
    extra_columns = {
        "_stays": F.lit("extra"),
        "tags": F.create_map(F.lit("a"), F.lit(1)),
    }
    docs = documents(spark, make_edge_case_rows()).withColumns(extra_columns)
    filtered_docs = filter_documents(
        docs, build_verdicts(docs, F.isnotnull("text")), once
    )
    expected = [row for row in make_edge_case_rows() if row[1] is not None]
    assert filtered_docs.dtypes == docs.dtypes
    assert collect_row_counts(filtered_docs, "doc_id", "text") == Counter(
        set(expected) if once else expected
    )


def test_texts_are_not_shuffled_when_few_rows_are_dropped(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(20)])
    filtered_docs = filter_documents(
        docs, build_verdicts(docs, F.col("doc_id") > 2), once=True
    )
    assert "hashpartitioning" not in get_executed_plan(filtered_docs)
    assert filtered_docs.count() == 17


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        filter_documents(docs, build_verdicts(docs, F.lit(True)), once=True).collect()
        == []
    )
