"""Test exact deduplication with the digest index, within a batch and across batches."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from cellmill.llm.exact_dedup import DigestIndex
from cellmill.sources.buckets import BucketedTable
from tests.llm.corpora import (
    texts_by_id,
    create_documents_df,
    collect_by_doc_id,
    with_edge_case_rows,
)
from tests.stops import SimulatedCrash, crash_after


def test_keeps_max_doc_id_per_text(any_spark, tmp_path):
    rows = with_edge_case_rows(["a", "A", "a ", "é", "é", None, "", *["a"] * 300])
    texts = {doc_id: text or "" for doc_id, text in texts_by_id(rows).items()}
    expected = {}
    for doc_id, text in texts.items():
        group_ids = [other_id for other_id in texts if texts[other_id] == text]
        expected[doc_id] = (
            max(group_ids),
            len(group_ids),
            doc_id == max(group_ids),
            sha256(text.encode()).digest(),
        )
    result_df = DigestIndex(any_spark, str(tmp_path)).add(
        create_documents_df(any_spark, rows)
    )
    assert (
        collect_by_doc_id(result_df, "keep_id", "group_size", "kept", "digest")
        == expected
    )


def test_incremental_batches_append_only_new_texts(spark, tmp_path):
    index_dir = tmp_path / "the lab's index"
    DigestIndex(spark, str(index_dir), n_buckets=5).add(
        create_documents_df(spark, [(doc_id, f"{doc_id}") for doc_id in range(40)])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, str(index_dir))
    batch_df = create_documents_df(spark, [(50, "7"), (51, "new"), (52, "new")])
    for _ in range(2):
        assert collect_by_doc_id(index.add(batch_df), "keep_id", "kept") == {
            50: (7, False),
            51: (52, False),
            52: (52, True),
        }
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in index_dir.glob("5-buckets/*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 41
    assert all(digests == sorted(digests) for digests in digests_per_file)

    unseen_df = index.unseen(spark.createDataFrame([(b"",)], "digest binary"))
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_compaction_writes_one_file_per_bucket_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    index = DigestIndex(spark, str(tmp_path), n_buckets=2)
    index.add(
        create_documents_df(spark, [(doc_id, f"{doc_id}") for doc_id in range(30)])
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BucketedTable, "write", crash_after(BucketedTable.write))
        index.compact(7)
    assert index.n_buckets == 2
    index.add(
        create_documents_df(spark, [(doc_id, f"{doc_id}") for doc_id in range(30, 60)])
    )

    assert DigestIndex(spark, str(tmp_path)).compact(3) == f"{tmp_path}/2-buckets"
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("*.3-buckets/*.parquet")
    ]
    assert (len(digests_per_file), sum(map(len, digests_per_file))) == (3, 60)
    assert all(digests == sorted(digests) for digests in digests_per_file)

    # This handle was opened before the compaction.
    result_df = index.add(
        create_documents_df(spark, [(70, "7"), (71, "47"), (72, "new")])
    )
    assert collect_by_doc_id(result_df, "keep_id", "kept") == {
        70: (7, False),
        71: (47, False),
        72: (72, True),
    }
    reopened_index = DigestIndex(spark, str(tmp_path))
    assert (reopened_index.n_buckets, reopened_index.entries().count()) == (3, 61)
