"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text). Each query processes its entire input table.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    archive,
    decontamination,
    packing,
    quality,
    sharding,
    substring_dedup,
    warc,
)
from riskloom.llm.html_extraction import extract_main_text
from riskloom.llm.jaccard_join import ShingleJoin
from riskloom.llm.language_id import fit_identifier, identify_languages
from riskloom.llm.lm_scoring import LanguageModel
from riskloom.session import new_scratch_dir

SEQUENCE_LENGTH = 2048
SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents and benchmark items sharing 80 characters within 7 edits, or 50 within 4."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, items, decontamination.DEFAULT_BUDGETS)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site templates and boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence.

    Returns each document's removal counts and a SHA-256 digest of its remaining bytes.
    """
    return substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = LanguageModel(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 75% of the labeled corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight size-balanced shards and checksum its text."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, SHARDS, {"text_crc32": checksum}).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and assign each piece a position in a 2,048-token sequence."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, keep_ids=False
    )
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`pack_documents` on the ``documents`` table."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pages in a content-addressed archive, then rebuild and describe the WARC files."""
    archive_dir = new_scratch_dir(spark, "archive")
    archive.store_records(
        warc.build_page_records(read_table(spark, data_dir, "pages")), archive_dir
    )
    index = warc.write_warc(
        archive.restore_records(spark, archive_dir), f"{archive_dir}/warc"
    )
    return warc.describe_pages(warc.read_warc(index))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by 80% Jaccard similarity on five-word shingles."""
    return ShingleJoin(read_table(spark, data_dir, "documents")).classes()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, a too-short-or-repetitive flag, and ``kept``."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), report=metrics
    )
    is_short = F.col("n_words") < quality.MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (is_short | is_repetitive).alias("base_failed")
    return evaluated.select("doc_id", *metrics, base_failed, "kept")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
