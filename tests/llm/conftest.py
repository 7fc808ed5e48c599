"""Data fixtures for the corpus job tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

TABLES = ("documents", "labels", "benchmark")

TOKENIZER_TEST_FILES = [
    "test_jobs.py",
    "test_language.py",
    "test_packing.py",
    "test_pipeline.py",
    "test_token_alignment.py",
]
collect_ignore = [] if "TOKENIZER_DIR" in os.environ else TOKENIZER_TEST_FILES


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
