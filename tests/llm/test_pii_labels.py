"""Test tagger training and evaluation on labelled spans. All PII is synthetic."""

import pytest

from deedbook.llm.pii.examples import generate_synthetic_examples
from deedbook.llm.pii.labels import fit_on_labels, evaluate_spans
from deedbook.llm.pii.patterns import KINDS, passes_luhn
from tests.llm.corpus import generate_prose

LABELLED_SCHEMA = "text string, labels array<struct<kind string, start int, end int>>"


def fix_card_check_digits(text: str, spans) -> str:
    """Fix the Luhn check digits of randomly generated card numbers so they count as valid cards."""
    for kind, start, end in spans:
        if kind == "card":
            digits = "".join(filter(str.isdigit, text[start : end - 1]))
            check_digit = next(
                digit for digit in "0123456789" if passes_luhn(digits + digit)
            )
            text = text[: end - 1] + check_digit + text[end:]
    return text


def build_labelled_documents(spark, n_documents: int, seed: int):
    """Build labelled documents with a long prefix, so a window taken from the start misses the PII."""
    prefix = f"🙂 {generate_prose(seed, 60)}\n"
    examples = generate_synthetic_examples(
        [generate_prose(seed + n, 80) for n in range(100)], n_documents, seed
    )
    offset = len(prefix)
    rows = [
        (
            prefix + fix_card_check_digits(text, spans),
            [(kind, start + offset, end + offset) for kind, start, end in spans],
        )
        for text, spans in examples
    ]
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def tagger(spark):
    edge_case_rows = [
        (None, None),
        ("", []),
        ("plain", None),
        ("Kim", [None, ("name", 0, 3), ("ip", 2, 900)]),
    ]
    labelled_df = build_labelled_documents(spark, 5000, 0).union(
        spark.createDataFrame(edge_case_rows, LABELLED_SCHEMA)
    )
    return fit_on_labels(labelled_df, max_chars=100)


def test_held_out_precision_and_recall_for_every_kind(spark, tagger):
    rows = evaluate_spans(build_labelled_documents(spark, 1000, 500), tagger).collect()
    assert {row["kind"] for row in rows} == set(KINDS)
    assert all(row["precision"] > 0.9 and row["recall"] > 0.85 for row in rows), rows


def test_only_exact_spans_match(spark, tagger):
    text = "write to kim@mail.example.org and so on"
    rows = [(text, [("email", 9, 29)])] * 2 + [(text, [("email", 9, 28)]), (text, None)]
    rows += [(None, None), ("Kim", [None, ("name", 0, 3)])]
    assert sorted(
        evaluate_spans(spark.createDataFrame(rows, LABELLED_SCHEMA), tagger).collect()
    ) == [
        ("email", 3, 4, 2, 0.5, 2 / 3),
        ("name", 1, 0, 0, None, 0.0),
    ]
    assert (
        evaluate_spans(spark.createDataFrame([], LABELLED_SCHEMA), tagger).collect()
        == []
    )
