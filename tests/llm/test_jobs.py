"""Tests for the corpus jobs on the sample dataset and on empty tables."""

import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cellmill.llm import jobs, jobs_sql
from cellmill.llm.vocabularies import resolve_tokenizer_path
from tests.compare import assert_same_rows

SQL_BY_JOB = {
    jobs.ngram_jaccard_join: jobs_sql.NGRAM_JACCARD_JOIN_SQL,
    jobs.substring_dedup: jobs_sql.SUBSTRING_DEDUP_SQL,
    jobs.benchmark_decontamination: jobs_sql.BENCHMARK_DECONTAMINATION_SQL,
    jobs.exact_dedup: jobs_sql.EXACT_DEDUP_SQL,
}
JOBS = [
    *SQL_BY_JOB,
    jobs.line_dedup,
    jobs.suffix_array_dedup,
    jobs.secret_scan,
    jobs.quality_classifier,
    jobs.language_id,
    jobs.sequence_packing,
    jobs.tokenizer_alignment,
    jobs.toxicity_classifier,
]


@pytest.fixture(scope="module")
def results(run, spark, sample_dir):
    futures = {job: run.start(job, spark, sample_dir) for job in JOBS}
    return {job: future.result().result for job, future in futures.items()}


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_jobs_match_reference_sql(job, results, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_rows(results[job], pa.table(connection.sql(SQL_BY_JOB[job])))


def test_empty_input_returns_no_rows_with_same_column_types(
    run, spark, empty_corpus_dir, results
):
    for job, future in {
        job: run.start(job, spark, empty_corpus_dir) for job in JOBS
    }.items():
        assert future.result().result.num_rows == 0
        assert future.result().result.schema.types == results[job].schema.types


def test_line_dedup_leaves_no_duplicate_lines(results, sample_documents):
    lines = [
        line
        for text in results[jobs.line_dedup]["text"].to_pylist()
        for line in text.split("\n")
        if line.strip()
    ]
    distinct_lines = {
        line
        for document in sample_documents.values()
        for line in document["text"].split("\n")
    }
    assert 0.98 * len(distinct_lines) < len(lines) == len(set(lines))


def test_suffix_array_dedup_matches_brute_force(results, sample_documents):
    texts = {
        doc_id: document["text"].encode()
        for doc_id, document in sample_documents.items()
    }
    hashes = {
        doc_id: [hash(text[pos : pos + 200]) for pos in range(len(text) - 199)]
        for doc_id, text in texts.items()
    }
    values, counts = np.unique(
        [value for doc_hashes in hashes.values() for value in doc_hashes],
        return_counts=True,
    )
    duplicate_hashes = set(values[counts > 1].tolist())
    for doc_id, *actual in (
        row.values() for row in results[jobs.suffix_array_dedup].to_pylist()
    ):
        removed_mask = np.zeros(len(texts[doc_id]), bool)
        for pos in (
            pos for pos, value in enumerate(hashes[doc_id]) if value in duplicate_hashes
        ):
            removed_mask[pos : pos + 200] = True
        remaining_bytes = np.frombuffer(texts.pop(doc_id), np.uint8)[~removed_mask]
        n_spans = np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) == 1)
        assert actual == [
            len(removed_mask),
            removed_mask.sum(),
            n_spans,
            sha256(remaining_bytes).hexdigest(),
        ]
    assert not texts


def test_secret_scan_reports_all_regex_matches(results, sample_documents):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    n_matched = n_reported = 0
    for row in results[jobs.secret_scan].to_pylist():
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, sample_documents[row["doc_id"]]["text"])
            if len(match[group]) >= min_length
        )
        matched, reported = [span for *_, span in matches], (
            row["spans"].split(",") if row["spans"] else []
        )
        assert row["base_sha256"] == sha256(",".join(matched).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in matched)
            for kind in rules
        )
        assert [span for span in reported if not span.startswith("tagged")] == matched
        n_matched = n_matched + len(matched)
        n_reported = n_reported + len(reported)
    assert 0 < n_matched <= n_reported < 2 * n_matched


def test_quality_classifier_recall_on_held_out_documents(results, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scored = results[jobs.quality_classifier].to_pylist()
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 3) == 1) for row in scored
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_language_id_accuracy_on_held_out_documents(results, sample_documents):
    predictions = results[jobs.language_id].to_pylist()
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 4) == 2) for row in predictions
    )
    is_correct = [
        row["lang_pred"] == sample_documents[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.97


def test_toxicity_classifier_accuracy_on_held_out_documents(results, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scored = results[jobs.toxicity_classifier].to_pylist()
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 4) == 2) for row in scored
    )
    held_out_rows = [
        row for row in scored if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.92
    )


def test_held_out_labels_do_not_leak_into_scores(
    run, spark, results, sample_dir, sample_documents, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for row in labels:
        row["quality"] ^= assign_fold(row["doc_id"], 3) == 1
        row["toxic"] ^= assign_fold(row["doc_id"], 4) == 2
    documents = [
        row | {"lang": "xx"} if assign_fold(doc_id, 4) == 2 else row
        for doc_id, row in sample_documents.items()
    ]
    for name, table in {"labels": labels, "documents": documents}.items():
        pq.write_table(pa.Table.from_pylist(table), tmp_path / f"{name}.parquet")

    classifiers = (jobs.quality_classifier, jobs.language_id, jobs.toxicity_classifier)
    for job, future in {
        job: run.start(job, spark, str(tmp_path)) for job in classifiers
    }.items():
        assert_same_rows(future.result().result, results[job])


def test_packed_chunk_checksums_match_reference_token_ids(results, sample_documents):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(None, "byte_bpe_50k.json"))
    )
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(document["text"], add_special_tokens=False).ids, 1],
            "<u4",
        )
        for doc_id, document in sample_documents.items()
    }
    chunks = results[jobs.sequence_packing].to_pylist()
    assert sum(chunk["length"] for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
