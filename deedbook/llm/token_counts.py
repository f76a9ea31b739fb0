"""Corpus token statistics, derived from an exact histogram of document lengths.

The corpus is tokenized once. For ``T`` tokens the histogram has at most ``sqrt(2 T) + 1`` rows, and
its suffix sums give the totals, the quantiles and the tokens retained under any context limit.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from deedbook.llm.batches import Batches, map_batches, slice_text_batches
from deedbook.llm.tokenizing import SLICE_BYTES, TokenizerFile
from deedbook.operators.ranking import with_running_totals


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, including duplicates.

    Null and empty texts have 0 tokens.
    """

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            _, offsets = tokenizer.encoder().encode(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_batches(texts, count_partition_tokens, "doc_id long, n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct non-null ``n_tokens`` (empty for empty input).

    ``docs_from`` and ``tokens_from`` are running totals over documents of at least this length, so
    the shortest length has the grand totals, repeated on every row as ``total_docs`` and
    ``total_tokens``. ``truncated_tokens`` is the token count after truncating all documents to this
    length. The length is the quantile for every fraction in ``(share_below, share_up_to]``.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    bins = (
        counts.filter(length.isNotNull())
        .groupBy(length)
        .agg(count("*").alias("n_docs"))
    )
    suffix_sums = with_running_totals(
        bins, [length.desc()], {"docs_from": n_docs, "tokens_from": length * n_docs}
    )
    totals = suffix_sums.agg(F.max("docs_from"), F.max("tokens_from")).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    docs_from = col("docs_from")
    return suffix_sums.withColumns(
        {
            "truncated_tokens": total_tokens - col("tokens_from") + length * docs_from,
            "share_below": (total_docs - docs_from) / total_docs,
            "share_up_to": (total_docs - docs_from + n_docs) / total_docs,
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each requested ``share`` of the documents.

    The length is null if there are no documents.
    """
    cumulative_docs = col("total_docs") - col("docs_from") + col("n_docs")

    def build_quantile_struct(probability: float) -> Column:
        fraction = Fraction(probability).limit_denominator(10**6)
        reaches_quantile = (
            cumulative_docs * fraction.denominator
            >= col("total_docs") * fraction.numerator
        )
        length = F.min(when(reaches_quantile, col("n_tokens")))
        return struct(lit(float(probability)).alias("share"), length.alias("n_tokens"))

    return histogram.agg(
        array(*map(build_quantile_struct, probabilities)).alias("rows")
    ).select(inline("rows"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the tokens lost and kept for each ``context_limit``."""

    def build_totals_struct(limit: int) -> Column:
        def get_total_over_limit(name: str) -> Column:
            return coalesce(F.max(when(col("n_tokens") > limit, col(name))), lit(0))

        tokens_lost = get_total_over_limit(
            "tokens_from"
        ) - limit * get_total_over_limit("docs_from")
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            get_total_over_limit("docs_from").alias("docs_cut"),
            tokens_lost.alias("tokens_lost"),
            (coalesce(F.max("total_tokens"), lit(0)) - tokens_lost).alias(
                "tokens_kept"
            ),
        )

    return histogram.agg(array(*map(build_totals_struct, limits)).alias("rows")).select(
        inline("rows")
    )
