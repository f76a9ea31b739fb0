"""Train and evaluate a tagger on documents with manually annotated PII.

A labelled table has ``text`` and ``labels`` columns. ``labels`` is an array of structs with a
``kind``, a ``start`` and an exclusive ``end`` in code points. Null texts and labels count as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    pmod,
    size,
    struct,
    substr,
    transform,
    try_divide,
    xxhash64,
)

from deedbook.llm.pii.detection import find_personal_data
from deedbook.llm.pii.patterns import KINDS, Span
from deedbook.llm.pii.tagger import Tagger
from deedbook.llm.pii.training import Example, train_tagger
from deedbook.operators.sampling import sample_rows


def fit_on_labels(
    labelled_df: DataFrame, max_docs: int = 4000, max_chars: int = 300
) -> Tagger:
    """Train on one excerpt of ``max_chars`` from each of ``max_docs`` documents, sampled by hash.

    PII is rare, so the excerpt is taken around one of the labels if there are any. Labels of an
    unsupported kind are treated as non-PII.
    """
    valid_labels = F.filter(
        _normalise_spans("labels"), lambda s: s.kind.isin(*KINDS) & (s.start < s.end)
    )
    non_empty_df = labelled_df.filter(length("text") > 0)
    keyed_df = non_empty_df.select(
        xxhash64("text").alias("key"), "text", valid_labels.alias("labels")
    )
    anchor_label = get(
        "labels", pmod("key", greatest(size("labels"), lit(1))).cast("int")
    )
    midpoint = coalesce(anchor_label.start, pmod("key", length("text")))
    excerpt_start = col("first")
    excerpts_df = keyed_df.withColumn(
        "first", greatest(midpoint - max_chars // 2, lit(0))
    ).select(
        "key",
        "first",
        substr("text", (excerpt_start + 1).cast("int"), lit(max_chars)),
        F.filter(
            "labels",
            lambda span: (span.end > excerpt_start)
            & (span.start < excerpt_start + max_chars),
        ),
    )
    sample = sorted(sample_rows(excerpts_df, max_docs, "key").collect())
    return train_tagger([_build_example(*row[1:]) for row in sample])


def evaluate_spans(labelled_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Return labelled, found and matched span counts, precision and recall for each ``kind``.

    A match requires the same kind, start and end. Metrics with a zero denominator are null,
    duplicate rows are counted separately, and empty input returns no rows.
    """
    predictions_df = find_personal_data(labelled_df.select("text", "labels"), tagger)
    predicted = _normalise_spans("spans")
    expected = _normalise_spans("labels")
    span_sets = {
        "labelled": expected,
        "found": predicted,
        "matched": array_intersect(predicted, expected),
    }
    kinds_df = predictions_df.unpivot(
        [], [s.kind.alias(name) for name, s in span_sets.items()], "side", "kinds"
    )
    counts_df = (
        kinds_df.select("side", explode("kinds").alias("kind"))
        .groupBy("kind")
        .agg(*(count_if(col("side") == name).alias(f"n_{name}") for name in span_sets))
    )
    return counts_df.withColumns(
        {
            "precision": try_divide("n_matched", "n_found"),
            "recall": try_divide("n_matched", "n_labelled"),
        }
    )


def _normalise_spans(spans_col: str) -> Column:
    """Return the distinct non-null spans, keeping only their kind and offsets."""

    def select_fields(span: Column) -> Column:
        offsets = (span[name].cast("long").alias(name) for name in ("start", "end"))
        return struct(span.kind.alias("kind"), *offsets)

    return coalesce(
        array_distinct(transform(array_compact(spans_col), select_fields)), array()
    )


def _build_example(excerpt_start: int, text: str, labels: list) -> Example:
    def to_local_offset(offset: int) -> int:
        return min(max(offset - excerpt_start, 0), len(text))

    return Example(
        text,
        [
            Span(kind, to_local_offset(start), to_local_offset(end))
            for kind, start, end in labels
        ],
    )
