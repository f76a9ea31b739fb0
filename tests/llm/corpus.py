"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

COMMON_WORDS = (
    "the of and to a in is that it for was on with as by be this are at from".split()
)
_SYLLABLES = "ka lo mi ren tu sha vel dor ni pe qua zim or est ul".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  It's padded,  isn't it?  ",
    "Straße ÉTÉ İstanbul ΟΔΟΣ 漢字かな 🙂🙂 e\u0301\u0323 \u1100\u1161\u11a8",
    "no\u00a0break \u2003 \u0085 \u3000 wide\x00nul\x1f \u2028 \n\n line",
    "a <|endoftext|> b<|startoftext|>  <|endoftext|>.",
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of pseudo-words mixed with about 25% common English words."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(COMMON_WORDS) + 1)]
    parts = []
    for position in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        if rng.random() < 0.27:
            word = rng.choices(COMMON_WORDS, weights)[0]
        word = word.capitalize() if position % 12 == 0 else word
        parts.append(
            word
            + (".\n" if position % 36 == 35 else ". " if position % 12 == 11 else " ")
        )
    return "".join(parts).strip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    /,
    **columns: Sequence[str | None],
) -> DataFrame:
    """Build a three-partition DataFrame of documents, numbered from 0 unless ``ids`` are given."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    string_columns = {
        name: pa.array(v, pa.string())
        for name, v in ({"text": texts} | columns).items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids} | string_columns)
    ).repartition(3)


def build_edge_case_rows(
    long_words: int = 5000,
) -> tuple[list[int | None], list[str | None]]:
    """Return ids and texts covering nulls, a very long text, a duplicate row and a duplicate id."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_prose(1, long_words)),
        (-5, generate_prose(2, 70)),
    ]
    rows += [(21, generate_prose(3, 80))] * 2 + [
        (21, generate_prose(4, 90)),
        (None, generate_prose(5, 60)),
        (None, None),
    ]
    ids, texts = zip(*rows)
    return list(ids), list(texts)


def build_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Build documents from :func:`build_edge_case_rows`, adding columns whose names an operator also uses."""
    ids, texts = build_edge_case_rows()
    return documents(
        spark,
        texts,
        ids,
        **{name: ["clash"] * len(ids) for name in conflicting_columns},
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows into a deterministic order, independent of partitioning."""
    return sorted(map(tuple, rows), key=repr)


def get_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum non-null id in each row's connected component. Edges are row index pairs."""
    labels = list(range(len(ids)))
    for src, dst in edges:
        old_label, new_label = labels[src], labels[dst]
        if old_label != new_label:
            labels = [new_label if label == old_label else label for label in labels]
    labelled_ids = [
        (label, row_id) for label, row_id in zip(labels, ids) if row_id is not None
    ]
    return [
        min((i for label, i in labelled_ids if label == row_label), default=None)
        for row_label in labels
    ]
