"""Test that each pipeline stage drops exactly the documents it is meant to filter out."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cellmill.llm.frames import materialize
from tests.llm.corpora import (
    texts_by_id,
    apply_random_edits,
    create_documents_df,
    random_text,
    with_edge_case_rows,
)


def write_side_tables(data_dir, labels, benchmark_texts):
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": list(labels.values())}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(len(benchmark_texts)), "text": benchmark_texts}),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_text(rng, rng.randint(60, 200)) for _ in range(60)]
    benchmark_text = random_text(rng, 15)
    spam_texts = [" | ".join([f"AD{i}!!"] * rng.randint(20, 90)) for i in range(20)]
    rows = with_edge_case_rows(
        [
            *clean_texts,
            *spam_texts,
            clean_texts[0],
            apply_random_edits(rng, clean_texts[1], 1) + " end",
            f"{random_text(rng, 90)} {benchmark_text}",
        ]
    )
    expected_ids = set(texts_by_id(rows))
    unlabelled_ids = {*range(50, 60), *range(75, 83)}
    write_side_tables(
        tmp_path,
        {
            doc_id: int(not 60 <= doc_id < 80)
            for doc_id in expected_ids - unlabelled_ids
        },
        [benchmark_text],
    )

    docs_df = create_documents_df(spark, rows)
    columns = docs_df.columns
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [set(range(60, 80)), {0, -2}, {81}, {82}], strict=True
    ):
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, str(tmp_path))),
            expected_ids - dropped_ids,
        )
        assert docs_df.columns == columns
        assert sorted(docs_df.select("doc_id", "text").collect()) == [
            row for row in texts_by_id(rows).items() if row[0] in expected_ids
        ]
        docs_df = docs_df.union(
            create_documents_df(
                spark, [row for row in rows if row[0] in (None, -4, -5)]
            )
        )
    assert {
        chunk.doc_id for chunk in pack_stage(spark, docs_df, str(tmp_path)).collect()
    } == expected_ids


def test_restart_reruns_only_incomplete_or_stale_steps(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    texts = [random_text(rng, 80) for _ in range(4)]
    pq.write_table(
        pa.table({"doc_id": range(5), "text": [*texts, texts[0]]}),
        tmp_path / "documents.parquet",
    )
    write_side_tables(tmp_path, {0: 1, 1: 1}, [texts[1]])

    def publish():
        return corpus_pipeline.publish(spark, str(tmp_path), str(tmp_path / "out"))

    def read_packed_doc_ids(output_dirs):
        return {
            doc_id
            for row in spark.read.parquet(output_dirs["sequences"]).collect()
            for doc_id in row.doc_ids
        }

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "find_contamination", raise_interrupted)
        publish()
    for completed_step in ("fit_quality_model", "DigestIndex", "JaccardJoin"):
        monkeypatch.setattr(corpus_pipeline, completed_step, raise_interrupted)
    resumed_dirs = publish()
    assert read_packed_doc_ids(resumed_dirs) == {2, 3, 4} and publish() == resumed_dirs

    pq.write_table(
        pa.table({"item_id": [0, 1], "text": texts[1:3]}),
        tmp_path / "benchmark.parquet",
    )
    assert read_packed_doc_ids(publish()) == {3, 4} and read_packed_doc_ids(
        resumed_dirs
    ) == {2, 3, 4}

    pq.write_table(
        pa.table({"doc_id": [0], "text": texts[:1]}), tmp_path / "documents.parquet"
    )
    with pytest.raises(InterruptedError):
        publish()


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).count() == 0
