"""Test deduplication by document id."""

from pyspark.sql import functions as F

from cellmill.llm.frames import dedup_by_doc_id
from tests.llm.corpora import (
    texts_by_id,
    create_documents_df,
    collect_by_doc_id,
    with_edge_case_rows,
)


def test_deduplicates_ids_without_shuffling_on_each_read(any_spark):
    rows = with_edge_case_rows(["first", "second"]) + [
        (1, f"version {number:03}") for number in range(500)
    ]
    docs = create_documents_df(any_spark, rows).select(
        F.col("text").alias("a copy.of text"), "*"
    )
    deduped_df = dedup_by_doc_id(docs)

    assert deduped_df.columns == docs.columns
    assert collect_by_doc_id(deduped_df, "text", "`a copy.of text`") == {
        doc_id: (text, text) for doc_id, text in texts_by_id(rows).items()
    }
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_tie_break_on_other_columns_is_independent_of_row_order(any_spark):
    rows = [(1, "same", "a"), (1, "same", "b"), (2, None, None)]
    schema = "doc_id bigint, text string, source string"
    for input_rows in (rows, rows[::-1]):
        assert collect_by_doc_id(
            dedup_by_doc_id(any_spark.createDataFrame(input_rows, schema)), "source"
        ) == {1: ("b",), 2: (None,)}
