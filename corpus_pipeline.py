"""From raw documents to packed training sequences: filter by quality, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the data directory with the ``labels`` and
``benchmark`` tables. All stages but the last are filters that return a subset of their input with all its columns.
Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id`` (keeping the maximum text value),
treats null text as empty, never truncates long text, and returns an empty result for empty input.

``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`` writes the sequences, resuming any interrupted run.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.llm.decontamination import find_contamination
from cellmill.llm.exact_dedup import DigestIndex
from cellmill.llm.frames import dedup_by_doc_id, materialize
from cellmill.llm.jaccard import JaccardJoin
from cellmill.llm.jobs import summarise_packing, read_corpus_table
from cellmill.llm.packing import assemble_sequences, pack_documents
from cellmill.llm.quality import fit_quality_model
from cellmill.operators.joins import broadcast_if_small
from cellmill.session import build_session
from cellmill.sources.ledger import Commit, Ledger, file_fingerprint, stage_label
from cellmill.workspace import resolve_output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and keep those with a probability of at least 0.5."""
    docs = dedup_by_doc_id(docs)
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.probability(docs) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest ID."""
    index = DigestIndex(spark, resolve_output_dir(spark, None, "digest-index"))
    return _exclude_documents(docs, index.add(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return _exclude_documents(
        docs, JaccardJoin(docs).components().filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, contamination.filter(F.array_size("hit_words") > 0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each sequence's pieces with their token IDs."""
    return summarise_packing(pack_documents(docs), "token_ids")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]

# Input tables, keyed by the first stage that depends on them.
_STAGE_INPUT_TABLES = {
    "quality_classifier": ("documents", "labels"),
    "benchmark_decontamination": ("benchmark",),
}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def publish(spark: SparkSession, sf_dir: str, out_dir: str) -> dict[str, str]:
    """Run all stages, assemble the ``sequences``, and return the Parquet directory of each step, in order.

    Every step is committed to a ledger in ``out_dir``. A rerun reuses completed steps whose input files are
    unchanged and recomputes the rest. An interruption therefore loses at most one step, and an extended benchmark
    can be applied without deduplicating the corpus again.
    """
    ledger = Ledger(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir)
    step_dirs = {}
    for name, step in [*STAGES, ("sequences", _assemble)]:
        tables = {
            table: read_corpus_table(spark, sf_dir, table)
            for table in _STAGE_INPUT_TABLES.get(name, ())
        }
        upstream_paths = [
            step_dir.removeprefix(ledger.path) for step_dir in step_dirs.values()
        ]
        label = stage_label(name, upstream_paths, tables and file_fingerprint(tables))
        step_dirs[name] = ledger.commit_once(
            label, partial(_write_step, partial(step, spark, docs, sf_dir))
        ).path
        docs = spark.read.parquet(step_dirs[name])
    return step_dirs


def main() -> None:
    """Publish the sequences and print the row count and output directory of each step."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir", help="where the steps are kept; name it again to resume"
    )
    args, spark = parser.parse_args(), build_session()
    for name, step_dir in publish(spark, args.data_dir, args.out_dir).items():
        print(f"{name:26}{spark.read.parquet(step_dir).count():>15,}  {step_dir}")


def _assemble(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    return assemble_sequences(pieces)


def _write_step(step: Callable[[], DataFrame], commit: Commit) -> None:
    step().write.parquet(commit.path)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. The IDs are materialized to measure their size; broadcasting avoids shuffling text."""
    unique_docs = dedup_by_doc_id(docs)
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    return unique_docs.join(
        broadcast_if_small(excluded_ids),
        unique_docs["doc_id"] == excluded_ids["doc_id"],
        "left_anti",
    )


if __name__ == "__main__":
    main()
