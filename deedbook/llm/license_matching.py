"""Match text to license templates by TF-IDF cosine similarity.

Terms are word unigrams and bigrams. A passage's similarity to a template is bounded by the norm of
the template's unit vector restricted to the terms in the text (Cauchy-Schwarz). Every passage is
scored against every template that this bound does not prune, so no match is lost. Sliding windows
of the template's word count are also scored, to find notices that share a line with other text.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np

from deedbook.llm.license_templates import ALL_RIGHTS_RESERVED, Template

Term = str | tuple[str, str]

_DECIMALS = 6

# Shorter windows would give false positives on prose fragments such as "all rights of".
_MIN_WINDOW_WORDS = 5

_COMMENT_BLOCK = re.compile(
    r"(?:(?<![^\r\n])[ \t]*+(?:#|//|/?\*|--|;|%)[^\r\n]*+\r?\n?)++"
)
_BLANK_LINE = re.compile(r"\n(?:[^\w\n]|_)*+\n")
_LINE_END = re.compile(r"\n")
_SENTENCE_END = re.compile(r"[.!?]\s")
_COPYRIGHT_HOLDER = re.compile(r"copyright\s++(?:\(c\)|©|\d{4})[^.\n]*+")
_WORD = re.compile(r"[^\W\d_]++|[0-9]++(?:\.[0-9]++)?")


class TemplateIndex:
    """Inverted index of normalized template vectors, with IDF computed over the templates."""

    def __init__(self, templates: Sequence[Template]):
        tokenized = [
            _WORD.findall(_mask_copyright_holders(text.lower()))
            for _, text in templates
        ]
        doc_freqs = Counter(
            term for words in tokenized for term in set(_extract_terms(words))
        )
        self._licenses = [license_id for license_id, _ in templates]
        self._window_words = [max(len(words), _MIN_WINDOW_WORDS) for words in tokenized]
        self._unseen_idf = 1 + math.log(1 + len(templates))
        self._idf = {
            term: self._unseen_idf - math.log(1 + n) for term, n in doc_freqs.items()
        }
        self._vectors = [self._unit_vector(words) for words in tokenized]
        postings = defaultdict(list)
        for template_id, vector in enumerate(self._vectors):
            for term, weight in vector.items():
                postings[term].append((template_id, weight))
        self._postings = {term: np.array(entries) for term, entries in postings.items()}

    def best_match(
        self, text: str | None, is_license: bool, min_cosine: float
    ) -> tuple[str | None, float | None]:
        """Return the best ``(license, cosine)``, or ``(None, None)`` if below ``min_cosine``."""
        matches = (
            (self._licenses[template_id], round(cosine, _DECIMALS))
            for template_id, cosine in self._cosines(
                (text or "").lower(), is_license, min_cosine
            )
            if cosine > 0
        )
        return min(
            (match for match in matches if match[1] >= min_cosine),
            key=lambda match: (match[0] == ALL_RIGHTS_RESERVED, -match[1], match[0]),
            default=(None, None),
        )

    def _cosines(
        self, text: str, is_license: bool, min_cosine: float
    ) -> Iterator[tuple[int, float]]:
        masked = _mask_copyright_holders(text)
        words = _WORD.findall(masked)
        if candidates := self._within_reach(words, min_cosine):
            for passage in {
                masked[start:stop]
                for start, stop in _iter_passage_spans(text, is_license)
            }:
                query = self._unit_vector(_WORD.findall(passage))
                for template_id in candidates:
                    vector = self._vectors[template_id]
                    yield template_id, math.fsum(
                        query[t] * vector[t] for t in query.keys() & vector.keys()
                    )
            yield from self._best_windows(words, candidates)
        if masked != text:
            # The mask extends to the end of the sentence and may hide a notice, so rescan unmasked.
            words = _WORD.findall(text)
            if candidates := self._within_reach(words, min_cosine):
                yield from self._best_windows(words, candidates)

    def _best_windows(
        self, words: list[str], candidates: list[int]
    ) -> Iterator[tuple[int, float]]:
        """Yield each candidate template's maximum cosine over sliding windows of its length."""
        vocab = {
            term: term_id
            for term_id, term in enumerate(dict.fromkeys(_extract_terms(words)))
        }
        ids = np.array([vocab[term] for term in _extract_terms(words)])
        unigram_ids, bigram_ids = np.split(ids, [len(words)])
        idf = np.array([self._idf_of(term) for term in vocab])
        by_size = defaultdict(list)
        for template_id in candidates:
            by_size[min(self._window_words[template_id], len(words))].append(
                template_id
            )
        for size, template_ids in by_size.items():
            ngram_windows = _SlidingWindows(unigram_ids, size), _SlidingWindows(
                bigram_ids, size - 1
            )
            norms = np.sqrt(
                sum(windows.sums(np.square(idf), power=2) for windows in ngram_windows)
            )
            for template_id in template_ids:
                vector, weights = self._vectors[template_id], np.zeros(len(vocab))
                for term in vector.keys() & vocab.keys():
                    weights[vocab[term]] = vector[term]
                dot_products = sum(
                    windows.sums(idf * weights, power=1) for windows in ngram_windows
                )
                yield template_id, float((dot_products / norms).max())

    def _within_reach(self, words: list[str], min_cosine: float) -> list[int]:
        """Return the ids of templates whose similarity upper bound meets ``min_cosine``."""
        postings = [
            self._postings[term]
            for term in self._postings.keys() & _extract_terms(words)
        ]
        if not postings:
            return []
        template_ids, weights = np.concatenate(postings).T
        upper_bounds = np.sqrt(
            np.bincount(template_ids.astype(int), np.square(weights))
        )
        return np.flatnonzero(upper_bounds >= min_cosine - 10**-_DECIMALS).tolist()

    def _idf_of(self, term: Term) -> float:
        # Unseen bigrams get zero weight, so an out-of-vocabulary word is penalized only once.
        return self._idf.get(term, self._unseen_idf if isinstance(term, str) else 0.0)

    def _unit_vector(self, words: list[str]) -> dict[Term, float]:
        """Return L2-normalized TF-IDF weights. Out-of-vocabulary terms only affect the norm."""
        counts = Counter(_extract_terms(words))
        weights = {
            term: (1 + math.log(n)) * self._idf_of(term) for term, n in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {
            term: weight / norm for term, weight in weights.items() if term in self._idf
        }


class _SlidingWindows:
    """Sliding windows of ``size`` term ids, updated incrementally as terms enter and leave."""

    def __init__(self, ids: np.ndarray, size: int):
        self._ids, self._size = ids, size
        order = np.argsort(ids, kind="stable")
        keys = ids[order] * 2 * len(ids) + order
        ranks = np.arange(len(ids))
        # Each term's frequency in the windows that end (entry) and start (exit) at its position.
        self._on_entry = np.empty_like(ids)
        self._on_exit = np.empty_like(ids)
        self._on_entry[order] = (
            ranks + 1 - np.searchsorted(keys, keys - size, side="right")
        )
        self._on_exit[order] = np.searchsorted(keys, keys + size) - ranks

    def sums(self, values: np.ndarray, power: int) -> np.ndarray:
        """Sum ``tf ** power * values[id]`` over the distinct terms of each window."""
        increments = np.diff(
            (1 + np.log(np.arange(1, self._size + 1))) ** power, prepend=0
        )
        weights = values[self._ids]
        deltas = increments[self._on_entry - 1] * weights
        deltas[self._size :] -= (increments[self._on_exit - 1] * weights)[
            : len(weights) - self._size
        ]
        return np.concatenate([[0], np.cumsum(deltas)])[self._size :]


def _extract_terms(words: list[str]) -> Iterable[Term]:
    return chain(words, pairwise(words))


def _mask_copyright_holders(text: str) -> str:
    """Replace copyright holder statements with spaces, preserving character offsets."""
    return _COPYRIGHT_HOLDER.sub(lambda match: " " * len(match[0]), text)


def _iter_passage_spans(text: str, is_license: bool) -> Iterator[tuple[int, int]]:
    """Yield comment block, paragraph, line and sentence spans, plus a license file's full span."""
    if is_license:
        yield 0, len(text)
    yield from (block.span() for block in _COMMENT_BLOCK.finditer(text))
    for separator in (_BLANK_LINE, _LINE_END, _SENTENCE_END):
        bounds = [
            0,
            *(pos for match in separator.finditer(text) for pos in match.span()),
            len(text),
        ]
        yield from zip(bounds[::2], bounds[1::2])
