"""Document quality filter based on repetition counts and divergence from a per-language reference.

A document's character-class and common-word histograms are compared with the reference for its
``lang`` using Jensen-Shannon distance. Scoring uses only row-level built-in Spark functions, so
document text is not shuffled and a long document only requires sorting its own words.
"""

import math
import operator
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from deedbook.functions.numeric import first_match
from deedbook.llm.words import WORD
from deedbook.operators.lookup import KEY_COUNT_COLUMN, Lookup
from deedbook.operators.ranking import get_top_k_per_group

# Classes other than lowercase or uncased letters and spaces. Any remaining character is a symbol.
_RARER_CLASSES = {
    "capital": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "punctuation": r"[\p{P}&&[^#*%&@/\\_{}\[\]]]",
}
CHARACTER_CLASSES = ("letter", "space", *_RARER_CLASSES, "symbol")

# Maximum length of a common word. Frequent function words are short in every language.
_COMMON_WORD_CHARS = 5
# Fixed-point scale: shares are summed as integers so the result is independent of summation order.
_PARTS = 10_000_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A distance check is skipped when the sample is too small: a document below
    ``min_histogram_chars`` or ``min_histogram_words``, or a language below ``min_reference_docs``.
    Otherwise, the expected sampling noise for the document's length is subtracted from each squared
    distance, and the result is divided by its squared threshold. A document is rejected if the two
    ratios sum to more than 1.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.28
    max_word_distance: float = 0.31
    min_histogram_chars: int = 200
    min_histogram_words: int = 50
    n_common_words: int = 20
    min_reference_docs: int = 5


def fit_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> Lookup:
    """Compute the reference ``class_shares``, ``common_words`` and ``word_shares`` per ``lang``.

    Shares are averaged over documents that are long enough, not repetitive and mostly lowercase
    letters and spaces, so junk documents do not skew them even when heavily duplicated.
    """
    n_words = size("words")
    is_prose = (
        (n_words >= max(1, rules.min_words))
        & (8 * length("rarer") <= col("n_chars"))
        & (size(array_distinct("words")) >= F.pow(n_words, 0.75))
    )
    # Compute all sums in one pass by exploding the classes, a document marker, then the words.
    names = when(is_prose, concat(lit([*CHARACTER_CLASSES, ""]), "words"))
    pos = col("place")
    n_classes = len(CHARACTER_CLASSES)
    kind = first_match(
        [(pos > n_classes, "word"), (pos < n_classes, "class")], "document"
    )
    class_share = col("class_counts")[pos] / col("n_chars")
    share = first_match(
        [(pos > n_classes, 1 / n_words), (pos < n_classes, class_share)], 1
    )
    totals = (
        _with_character_classes(docs.select("text", "lang"))
        .select("*", posexplode(names).alias("place", "name"))
        .filter((pos <= n_classes) | (length("name") <= _COMMON_WORD_CHARS))
        .groupBy("lang", kind.alias("kind"), "name")
        .agg(F.sum((share * _PARTS).cast("long")).alias("parts"))
        .withColumn("is_spelled", col("name").rlike(r"\p{L}"))
    )
    order = [desc("is_spelled"), desc("parts"), "name"]
    top_k = max(rules.n_common_words, len(CHARACTER_CLASSES))
    ranked = get_top_k_per_group(totals, ["lang", "kind"], order, top_k, "rank")

    def get_scaled_total(kind: str, name: str) -> Column:
        return F.max(when((ranked.kind == kind) & (ranked.name == name), ranked.parts))

    doc_total = get_scaled_total("document", "")
    is_word = (ranked.kind == "word") & ranked.is_spelled
    is_common = is_word & (ranked.rank <= rules.n_common_words)
    top_words = sort_array(
        collect_list(when(is_common, struct("rank", "name", "parts")))
    )
    references = ranked.groupBy("lang").agg(
        F.round(doc_total / _PARTS).cast("long").alias(KEY_COUNT_COLUMN),
        array(
            *(get_scaled_total("class", c) / doc_total for c in CHARACTER_CLASSES)
        ).alias("class_shares"),
        top_words["name"].alias("common_words"),
        transform(top_words["parts"], lambda total: total / doc_total).alias(
            "word_shares"
        ),
    )
    return Lookup.of(
        references.filter(col(KEY_COUNT_COLUMN) >= rules.min_reference_docs), ["lang"]
    )


def score_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Lookup | None = None,
) -> DataFrame:
    """Add count metrics, both distances and the ``base_failed`` and ``kept`` flags to each row.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    ``base_failed`` marks documents with too few words or too many repeated words, including null
    and empty texts. A distance is null when a minimum sample size is not met. If ``references`` is
    omitted, it is fitted on ``docs``; a null ``lang`` is treated as a separate language. IDs are
    not used, so they may be null or duplicated.
    """
    references = references or fit_references(docs, rules)
    rows = references.attach(_with_character_classes(docs))
    rows = _with_optimiser_barrier(
        rows, trigrams=_sorted_trigrams(col("words"))
    ).withColumns(
        {
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
            "word_counts": transform(
                "common_words", lambda word: _count_occurrences("trigrams", word)
            ),
        }
    )
    n_words = size("words").cast("long")
    word_counts = array_append("word_counts", n_words - _array_sum("word_counts"))
    word_shares = array_append(
        "word_shares", greatest(1 - _array_sum("word_shares"), lit(0.0))
    )
    metrics = {
        "n_words": n_words,
        "word_chars": col("n_chars")
        - col("class_counts")[CHARACTER_CLASSES.index("space")],
        "n_symbols": regexp_count("rarer", lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("long"),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("trigrams")).cast(
            "long"
        ),
        "char_distance": _histogram_distance(
            "class_counts", col("n_chars"), "class_shares", rules.min_histogram_chars
        ),
        "word_distance": _histogram_distance(
            word_counts, n_words, word_shares, rules.min_histogram_words
        ),
    }
    scored = _with_optimiser_barrier(rows, **metrics)

    base_failed = (scored.n_words < rules.min_words) | (
        100 * scored.n_repeat_words > rules.max_repeat_percent * scored.n_words
    )
    divergence = (
        _correct_for_sampling_noise("char_distance", len(CHARACTER_CLASSES), "n_chars")
        / rules.max_char_distance**2
        + _correct_for_sampling_noise(
            "word_distance", rules.n_common_words + 1, "n_words"
        )
        / rules.max_word_distance**2
    )
    flags = {"base_failed": base_failed, "kept": ~base_failed & (divergence <= 1)}
    passthrough_cols = (
        scored.row[name].alias(name) for name in docs.drop(*metrics, *flags).columns
    )
    return scored.withColumns(flags).select(*passthrough_cols, *metrics, *flags)


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`score_documents` marks as kept, with only the input columns."""
    wrapped = docs.select("text", "lang", struct("*").alias("original"))
    return score_documents(wrapped, rules).filter("kept").select("original.*")


def jensen_shannon_distance(p: Column | str, q: Column | str) -> Column:
    """Return the distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return when(prob > 0, prob * log2(2 * prob / (prob + other_prob))).otherwise(
            0.0
        )

    divergence = _array_sum(
        zip_with(p, q, lambda a, b: (kl_term(a, b) + kl_term(b, a)) / 2)
    )
    return sqrt(F.abs(divergence))


def _with_optimiser_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator so the optimiser cannot inline them into filters or lambdas."""
    fields = (value.alias(name) for name, value in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def _with_character_classes(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct and add ``words``, ``class_counts`` and ``rarer`` characters."""
    rows = docs.select(
        struct("*").alias("row"),
        *(coalesce(name, lit("")).alias(name) for name in ("text", "lang")),
    )
    # Strip the most common characters first: Java matches a literal character class much faster
    # than a Unicode property.
    remaining_chars = regexp_replace("text", f"[{string.ascii_lowercase} ]+", "")
    rows = _with_optimiser_barrier(
        rows,
        parts=split(regexp_replace("text", r"[\t\n\x0B\f\r]", " "), " "),
        n_chars=length("text").cast("long"),
        rarer=regexp_replace(
            remaining_chars, r"[\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""
        ),
    )
    n_spaces = size("parts") - 1
    rarer_counts = [
        regexp_count("rarer", lit(pattern)) for pattern in _RARER_CLASSES.values()
    ]
    n_symbols = length(
        regexp_replace("rarer", f"[{''.join(_RARER_CLASSES.values())}]+", "")
    )
    counts = array(
        rows.n_chars - n_spaces - length("rarer"), n_spaces, *rarer_counts, n_symbols
    )
    return _with_optimiser_barrier(
        rows, words=array_remove("parts", ""), class_counts=counts
    )


def _count_occurrences(trigrams: str, word: Column) -> Column:
    """Count the sorted trigrams that start with ``word``, using two binary searches."""
    bits = sequence(log2(size(trigrams)).cast("int") + 1, lit(0))

    def binary_search(compare: Callable[[Column, Column], Column]) -> Column:
        def advance(count: Column, bit: Column) -> Column:
            candidate = count + call_function("shiftleft", lit(1), bit)
            probe_word = get(trigrams, candidate - 1).word0
            return when(compare(probe_word, word), candidate).otherwise(count)

        return aggregate(bits, lit(0), advance)

    return (binary_search(operator.le) - binary_search(operator.lt)).cast("double")


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _sorted_trigrams(words: Column) -> Column:
    """Return sorted word trigrams with their positions, padded with nulls at the end of the text."""
    n_words = size(words)
    shifted = (
        F.slice(words, 1 + offset, n_words).alias(f"word{offset}")
        for offset in range(3)
    )
    positions = sequence(lit(1), greatest(n_words, lit(1)))
    return sort_array(arrays_zip(*shifted, positions.alias("place")))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    """Count the distinct word positions covered by repeated trigrams.

    Duplicates are adjacent in the sorted array, and each matching pair contributes six positions.
    """

    def get_covered_positions(left: Column, right: Column) -> Column:
        is_match = (
            (left.word2 == right.word2)
            & (left.word1 == right.word1)
            & (left.word0 == right.word0)
        )
        positions = array(
            *(
                trigram.place + offset
                for trigram in (left, right)
                for offset in range(3)
            )
        )
        return when(is_match, positions).otherwise(array())

    pair_positions = zip_with(
        trigrams, F.slice(trigrams, 2, size(trigrams)), get_covered_positions
    )
    return size(array_distinct(flatten(pair_positions)))


def _histogram_distance(
    counts: Column | str, total: Column, ref_shares: Column | str, min_total: int
) -> Column:
    observed_shares = transform(counts, lambda count: count / total)
    return when(
        total >= max(1, min_total), jensen_shannon_distance(observed_shares, ref_shares)
    )


def _correct_for_sampling_noise(
    distance_col: str, n_bins: int, sample_size_col: str
) -> Column:
    """Return the squared distance minus the expected sampling noise, clamped at zero.

    With ``n`` samples and ``k`` bins, the noise is about ``(k - 1) / (8 n ln 2)``.
    """
    noise = try_divide(lit((n_bins - 1) / (8 * math.log(2))), sample_size_col)
    return greatest(F.pow(distance_col, 2) - noise, lit(0.0))
