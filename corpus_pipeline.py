"""Convert raw documents to packed training sequences in five stages, each persisted as Parquet.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the previous stage's full output.
The first four preserve the input columns. The first stage drops documents with null or empty
text, and the second removes duplicate rows. IDs and the other columns are nullable, and an empty
input table produces no sequences.

Usage: ``spark-submit corpus_pipeline.py --input DATA_FOLDER --output FOLDER``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from deedbook.errors import MissingInputError
from deedbook.llm.near_duplicates import drop_near_duplicates
from deedbook.llm.packing import assemble_sequences, split_documents, pack_pieces
from deedbook.llm.pii.detection import find_personal_data, fit_tagger
from deedbook.llm.quality import keep_good_documents
from deedbook.llm.queries import WORD_TOKENIZER, load_documents
from deedbook.llm.substrings import remove_repeated_passages
from deedbook.llm.tokenizing import TokenizerFile
from deedbook.operators.reshape import create_literal_df
from deedbook.session import build_session
from deedbook.sources.tables import OutputFolder, table_path
from deedbook.storage.scratch import stage_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical for their language."""
    return keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 35-word spans and drop documents that become empty as a result."""
    deduped_df = remove_repeated_passages(_pack_other_columns(docs))
    return _restore_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"), col("text")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``[EMAIL]``."""
    return _restore_columns(
        find_personal_data(_pack_other_columns(docs), fit_tagger(docs)), col("redacted")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token IDs and position in a 2,048-token sequence."""
    return pack_pieces(split_documents(docs, TokenizerFile.read(WORD_TOKENIZER)))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs


def publish(
    spark: SparkSession, data_dir: str, output_dir: str, start: str | None = None
) -> DataFrame:
    """Write each stage's output, ``sequences`` and the row-count ``funnel``; return the funnel.

    ``start`` names the stage to resume from. Earlier stages are read from ``output_dir``.
    """
    output = OutputFolder(spark, output_dir, table_path(data_dir, "documents"))
    n_skipped = [name for name, _ in STAGES].index(start) if start else 0
    docs, funnel = load_documents(spark, data_dir), []
    for stage_no, (name, stage_fn) in enumerate(STAGES, start=1):
        rows_in = docs.count()
        if stage_no > n_skipped:
            docs = output.write_parquet(name, stage_fn(spark, docs, data_dir))
        elif output.is_complete(name):
            docs = spark.read.parquet(output.path(name))
        else:
            raise MissingInputError(
                f"cannot start at {start}, as {name} has not finished"
            )
        funnel.append((stage_no, name, rows_in, docs.count()))
    output.write_parquet("sequences", assemble_sequences(docs))
    schema = "stage_no int, stage string, rows_in long, rows_out long"
    return output.write_parquet(
        "funnel", create_literal_df(spark, funnel, schema).coalesce(1)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run :func:`publish` from the command line and show the row counts per stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="the folder for the tables")
    parser.add_argument(
        "--start", choices=dict(STAGES), help="reuse the stages before this one"
    )
    options = parser.parse_args(argv)
    with build_session("deedbook corpus") as spark:
        publish(spark, options.input, options.output, options.start).orderBy(
            "stage_no"
        ).show()


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in a struct, blanking its text field to avoid a second copy."""
    passthrough = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", passthrough.alias("document"))


def _restore_columns(df: DataFrame, text: Column) -> DataFrame:
    document = col("document").withField("text", text)
    with_char_count = document.withField("n_chars", length(text).cast("long"))
    return df.select(with_char_count.alias("document")).select("document.*")


if __name__ == "__main__":
    main()
