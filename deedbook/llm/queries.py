"""Queries that run each operator on a full table in a data directory, hashing large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from deedbook.llm import bpe, packing, quality, substrings, token_counts, token_files
from deedbook.llm.embedding_duplicates import embedding_components
from deedbook.llm.near_duplicates import Similarity, near_duplicate_components
from deedbook.llm.pii.detection import find_personal_data, fit_tagger
from deedbook.llm.pii.patterns import BASE_KINDS
from deedbook.llm.tokenizing import TokenizerFile
from deedbook.llm.words import split_words
from deedbook.sources.tables import table_path
from deedbook.storage.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token IDs and decoded text."""
    tokenizer = TokenizerFile.read(WORD_TOKENIZER)
    return bpe.encode_documents(
        load_documents(spark, data_dir), tokenizer, decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and filter flags."""
    docs = load_documents(spark, data_dir).select("doc_id", "text", "lang")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality.score_documents(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a word-bigram similarity of at least 80%."""
    return near_duplicate_components(
        load_documents(spark, data_dir), Similarity(shingle_words=2)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component at a cosine similarity of at least 0.95."""
    return embedding_components(spark.read.parquet(table_path(data_dir, "embeddings")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows; return word counts and a hash of each remaining text."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    text_hash = sha2(concat_ws(" ", split_words("text")), 256).alias("kept_sha256")
    return substrings.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", text_hash
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER)
    token_files.write_token_files(
        load_documents(spark, data_dir), tokenizer, output_dir
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    tokenizer = TokenizerFile.read(WORD_TOKENIZER)
    pieces_df = packing.split_documents(load_documents(spark, data_dir), tokenizer)
    return packing.pack_pieces(pieces_df.drop("ids"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's regex spans, plus all its spans as a string."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span.is_base)

    def format_spans(spans: Column | str) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return find_personal_data(docs, fit_tagger(docs)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts by token length, with totals, quantiles and truncated totals."""
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER)
    counts_df = token_counts.count_tokens(load_documents(spark, data_dir), tokenizer)
    return token_counts.length_histogram(counts_df)
