"""Corpus processing jobs over a data directory. Each reports per-document results, with long values hashed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.llm.decontamination import find_contamination
from cellmill.llm.exact_dedup import DigestIndex
from cellmill.llm.jaccard import JaccardJoin
from cellmill.llm.language import fit_language_model
from cellmill.llm.line_dedup import dedup_lines
from cellmill.llm.packing import pack_documents
from cellmill.llm.quality import fit_quality_model
from cellmill.llm.secret_examples import build_weak_examples
from cellmill.llm.secret_patterns import PATTERNS
from cellmill.llm.secret_scan import fit_secret_tagger, scan_secrets
from cellmill.llm.substring_dedup import remove_repeated_words
from cellmill.llm.suffix_dedup import remove_repeated_bytes
from cellmill.llm.token_alignment import (
    align_tokenizations,
    count_links,
    score_links,
    summarise_alignments,
)
from cellmill.llm.tokenizer_pair import TokenizerPair
from cellmill.llm.toxicity import fit_toxicity_model
from cellmill.workspace import resolve_output_dir


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) or ``benchmark`` (item_id, text)."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    deduped = dedup_lines(read_corpus_table(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_lines",
        _array_size_as_long("removed_lines").alias("n_removed"),
        "text",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and report removal statistics per document."""
    deduped = remove_repeated_bytes(read_corpus_table(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size_as_long("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences that appear in an earlier document and report removal statistics per document."""
    deduped = remove_repeated_words(read_corpus_table(spark, data_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:stop spans, with counts and a digest of the pattern matches."""
    docs = read_corpus_table(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
            ),
            ",",
        )

    return scan_secrets(docs, fit_secret_tagger(build_weak_examples(docs))).select(
        "doc_id",
        *(
            _array_size_as_long(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    matches = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return matches.select(
        "doc_id",
        "n_words",
        _array_size_as_long("hit_words").alias("n_hit"),
        _array_size_as_long("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (_array_size_as_long("hit_words") > 0).alias("contaminated"),
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Select one document to keep per distinct text. Pass ``index_dir`` to also deduplicate against earlier batches."""
    index = DigestIndex(spark, resolve_output_dir(spark, index_dir, "digest-index"))
    indexed = index.add(read_corpus_table(spark, data_dir))
    return indexed.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.probability(docs).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir)).components()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each document chunk."""
    return summarise_packing(pack_documents(read_corpus_table(spark, data_dir)))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score the links by corpus frequency."""
    alignments = align_tokenizations(
        read_corpus_table(spark, data_dir), TokenizerPair()
    )
    return summarise_alignments(score_links(alignments, count_links(alignments)))


def toxicity_classifier(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score the toxicity of each document, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _assign_fold(4) == 2
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.probability(docs).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def summarise_packing(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the packing columns with a checksum in place of the token IDs, followed by any ``extra_cols``."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def _array_size_as_long(array_col: Column | str) -> Column:
    return F.array_size(array_col).cast("long")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
