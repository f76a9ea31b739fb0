"""Detect and redact PII in a DataFrame of documents without shuffling the text."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    greatest,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)

from deedbook.llm.batches import ship_library, slice_text_batches
from deedbook.llm.pii.examples import generate_synthetic_examples
from deedbook.llm.pii.patterns import (
    PII_HINT_PATTERN,
    KINDS,
    Span,
    find_base_spans,
    is_plausible,
)
from deedbook.llm.pii.tagger import Tagger
from deedbook.llm.pii.training import train_tagger
from deedbook.operators.sampling import sample_rows

_SLICE_BYTES = 2 << 20
_FINDINGS_SCHEMA = "spans array<struct<kind string, start int, end int, is_base boolean>>, redacted string"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "is_base": pa.bool_()}
)
_INSIDE_WORD = re.compile("(?<=[A-Za-z0-9])[A-Za-z0-9]")


def fit_tagger(
    docs_df: DataFrame, max_docs: int = 2000, max_chars: int = 300
) -> Tagger:
    """Train a tagger on synthetic PII injected into text sampled from the corpus.

    The sample is limited to one snippet of ``max_chars`` from each of ``max_docs`` documents, both
    chosen by hash. For manually labeled spans, see :mod:`deedbook.llm.pii.labels`.
    """
    texts_df = docs_df.select(xxhash64("doc_id", "text").alias("key"), "text")
    start = 1 + pmod("key", greatest(length("text") - max_chars, lit(1)))
    snippet = substr("text", start.cast("int"), lit(max_chars))
    sample = sample_rows(
        texts_df.withColumn("text", snippet), max_docs, "key"
    ).collect()
    return train_tagger(
        generate_synthetic_examples(sorted(row.text for row in sample if row.text))
    )


def find_personal_data(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Add each row's PII ``spans``, sorted by start and then kind, and its ``redacted`` text.

    A span has ``kind``, ``start`` and ``end`` in code points, and ``is_base`` if a pattern matched
    it. The tagger adds plausible spans that lie mostly outside the pattern matches. Redaction
    replaces each span, or group of overlapping spans, with a placeholder such as ``[EMAIL]``. Null
    or empty text has no spans and is unchanged. Ids are not used, so they may be null or duplicated.
    """

    @arrow_udf(_FINDINGS_SCHEMA)
    def detect_pii(texts: pa.Array) -> pa.Array:
        batches = pa.table({"text": texts.fill_null("")}).to_batches()
        slices = slice_text_batches(batches, _SLICE_BYTES)
        rows = [
            row for batch in slices for row in _detect_and_redact(batch["text"], tagger)
        ]
        return pa.array(
            rows, pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})
        )

    ship_library(docs_df.sparkSession)
    findings = detect_pii("text")
    return docs_df.withColumns(
        {"spans": findings.spans, "redacted": coalesce(findings.redacted, "text")}
    )


def _detect_and_redact(column: pa.Array, tagger: Tagger) -> list[tuple]:
    texts, rows = column.to_pylist(), []
    has_pii_hint = pc.match_substring_regex(column, PII_HINT_PATTERN).to_pylist()
    for text, may_match, tagged_spans in zip(texts, has_pii_hint, tagger.spans(texts)):
        base_spans = find_base_spans(text) if may_match else []
        findings = [(span, True) for span in base_spans]
        findings += [
            (span, False) for span in _select_new_spans(text, base_spans, tagged_spans)
        ]
        findings.sort(
            key=lambda pair: (pair[0].start, KINDS.index(pair[0].kind), pair[0].end)
        )
        redacted = _redact(text, [span for span, _ in findings]) if findings else None
        rows.append(([(*span, is_base) for span, is_base in findings], redacted))
    return rows


def _select_new_spans(
    text: str, base_spans: Sequence[Span], tagged_spans: Sequence[Span]
) -> list[Span]:
    """Expand tagged spans to word boundaries and keep plausible ones mostly outside base spans."""
    covered = np.zeros(len(text) if tagged_spans else 0, bool)
    new_spans = []
    prev_end = 0
    for span in base_spans:
        covered[span.start : span.end] = True
    for kind, start, end in tagged_spans:
        if end <= prev_end:
            continue
        while _INSIDE_WORD.match(text, start):
            start -= 1
        while _INSIDE_WORD.match(text, end):
            end += 1
        prev_end = end
        if covered[start:end].mean() <= 0.5 and is_plausible(kind, text[start:end]):
            new_spans.append(Span(kind, start, end))
    return new_spans


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
