"""Test the PII patterns against reference regexes and the tagger on held-out data.

All addresses, numbers and credentials in this module are synthetic.
"""

import random
import re
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from deedbook.llm.pii.decoding import reconcile_windows, viterbi
from deedbook.llm.pii.detection import find_personal_data, fit_tagger
from deedbook.llm.pii.examples import generate_synthetic_examples
from deedbook.llm.pii.patterns import find_base_spans
from deedbook.llm.pii.tagger import CORE_CHARS, N_SYMBOLS, N_TAGS, Tagger
from deedbook.llm.pii.training import loss_and_gradient, init_tagger
from tests.llm.corpus import documents, build_edge_case_documents, generate_prose

SECRET = "3fa94c07be5d61a28c0e7b4f9d13a6520c8e7f41"

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return fit_tagger(
        documents(spark, [generate_prose(seed, 80) for seed in range(200)] + [None, ""])
    )


def test_base_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"@.. -+(_aé01",
        "255",
        "0256",
        "1.2.3",
        "x@y.z",
        "4111111111111111",
        "+44 20 7946",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        expected = [
            (kind, *match.span())
            for kind, pattern in PLAIN_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(kind, match[0])
        ]
        assert find_base_spans(text) == expected
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(PLAIN_PATTERNS)


def test_long_character_runs_do_not_cause_excessive_backtracking():
    assert find_base_spans("a" * 10**6 + " @ " + "9" * 10**6 + ".1.1.1") == []


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = Tagger(*(w.astype(np.float64) for w in vars(init_tagger(3, rng)).values()))
    batch = rng.integers(0, N_SYMBOLS, (9, 4)), rng.integers(0, N_TAGS, (9, 4))
    _, gradient = loss_and_gradient(model, *batch)
    for name, weights in vars(model).items():
        delta = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, _ = loss_and_gradient(
            replace(model, **{name: weights + delta}), *batch
        )
        loss_minus, _ = loss_and_gradient(
            replace(model, **{name: weights - delta}), *batch
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient[name] * delta).sum(), rel=1e-4
        )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = [0, 4, 5, 11, 14]
    tags = viterbi(scores, transitions, np.array(offsets))
    for start, stop in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=stop - start)))
        path_scores = scores[np.arange(start, stop), paths].sum(axis=1)
        path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        assert tags[start:stop].tolist() == paths[path_scores.argmax()].tolist()


@pytest.mark.parametrize("n_steps", [1, 2, 9])
def test_reconciled_windows_match_full_sequence_viterbi(n_steps):
    rng = np.random.default_rng(n_steps)
    scores = rng.normal(size=(60, n_steps, 4))
    transitions = 2 * rng.normal(size=(4, 4))
    offsets = np.array([0, 1, 3, 45, 59, 60])
    expected = viterbi(scores.reshape(-1, 4), transitions, offsets * n_steps)
    assert reconcile_windows(scores, transitions, offsets).tolist() == expected.tolist()


def test_detects_all_spans_in_long_text_with_dense_pii(tagger):
    line = f'and so the token = "{SECRET}" was in it\n'
    starts = range(line.index(SECRET), 5000 * len(line), len(line))
    assert tagger.spans([line * 5000]) == [
        [("secret", s, s + len(SECRET)) for s in starts]
    ]


def test_exact_match_accuracy_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(
        [generate_prose(seed, 80) for seed in range(500, 600)], 1000, seed=7
    )
    predictions = tagger.spans([example.text for example in examples])
    assert (
        np.mean(
            [
                spans == list(example.spans)
                for spans, example in zip(predictions, examples)
            ]
        )
        > 0.95
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = generate_prose(3, 200)
    starts = range(CORE_CHARS - len(SECRET) - 2, CORE_CHARS + 3)
    texts = [f'{filler[: start - 10]} token = "{SECRET}" {filler}' for start in starts]
    assert tagger.spans(texts) == [
        [("secret", start, start + len(SECRET))] for start in starts
    ]


def test_redacts_both_pattern_and_tagger_spans(spark, tagger):
    cases = {
        "ann.lee@mail.example.org": "[EMAIL]",
        "4111 1111 1111 1111": "[CARD]",
        "bo@192.0.2.17": "[EMAIL]",
        "(202) 555-0147": "[PHONE]",
        "bob [at] example [dot] org": "[EMAIL]",
        "000-12-3456": "[NATIONAL_ID]",
        f'token = "{SECRET}"': 'token = "[SECRET]"',
        "2021-03-04": "2021-03-04",
        "4111111111111112": "4111111111111112",
    }
    separator = " and so 🙂 to the "
    row = find_personal_data(documents(spark, [separator.join(cases)]), tagger).first()
    assert row["redacted"] == separator.join(cases.values())
    assert [span["is_base"] for span in row["spans"]] == [True] * 4 + [False] * 4


def test_edge_case_rows_without_pii_are_unchanged(spark, tagger):
    docs_df = build_edge_case_documents(spark, "spans", "redacted")
    rows = find_personal_data(docs_df, tagger).collect()
    assert len(rows) == docs_df.count()
    assert all(row["spans"] == [] and row["redacted"] == row["text"] for row in rows)
    assert find_personal_data(documents(spark, []), tagger).collect() == []
