"""Test that window hashes and codes are equal if and only if the word windows are equal."""

import random

import pyarrow as pa
import pytest

from deedbook.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of


@pytest.mark.parametrize("width", [1, 2, 5, 35])
@pytest.mark.parametrize("whole_if_short", [False, True])
def test_distinct_windows_map_one_to_one_to_hashes_and_codes(width, whole_if_short):
    rng = random.Random(width)
    similar_words = [
        char * n + suffix
        for char in "a\x00"
        for n in range(42)
        for suffix in ("", "b", "é")
    ]
    long_text = " ".join(rng.choices(similar_words, k=20_000))
    texts = [*EDGE_CASE_TEXTS, long_text, "a b", "b a", "a\tb", long_text[5000:]]
    windows = [
        tuple(words[start : start + width])
        for words in map(words_of, texts)
        for start in range(max(len(words) - width + 1, whole_if_short and bool(words)))
    ]
    words = Words.of(pa.array(texts))
    hashes_by_lane = [
        words.window_hashes(width, whole_if_short, lane) for lane in (0, 1)
    ]
    for keys in (words.window_codes(width, whole_if_short), *hashes_by_lane):
        window_key_pairs = set(zip(windows, keys.tolist(), strict=True))
        assert len(window_key_pairs) == len(set(windows)) == len(set(keys.tolist()))
    assert not (hashes_by_lane[0] == hashes_by_lane[1]).any()


def test_texts_without_words_have_no_windows():
    words = Words.of(pa.array([None, "", " \n"]))
    assert len(words.window_hashes(2, True)) == len(words.window_codes(2, True)) == 0
