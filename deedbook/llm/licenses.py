"""Detect the license of each repository file, declared in the file or inherited by directory.

Each file's passages are compared with templates by the cosine similarity of sparse TF-IDF
vectors of unigrams and bigrams. An unmatched file inherits from the license files in its nearest
ancestor directory that has any.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_element_at,
    when,
)

from deedbook.llm.batches import Batches, map_batches
from deedbook.llm.license_matching import TemplateIndex
from deedbook.llm.license_templates import Template, standard_templates
from deedbook.operators.lookup import KEY_COUNT_COLUMN, join_salted
from deedbook.storage.scratch import checkpoint

# Assigned to a license file that matches no template. It still overrides ancestor licenses.
UNRECOGNISED = "NOASSERTION"

# Limit the total template size because the template terms are broadcast.
MAX_TEMPLATE_CHARS = 10_000_000

_LICENSE_FILE = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)?|\.lesser)?(\.(md|txt|rst))?$"
)


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[Template] | None = None,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Detect the ``license`` for each input row of ``doc_id``, ``repo``, ``path`` and ``text``.

    ``own_license`` and ``cosine`` give the best match anywhere in the text. ``inherited_license``
    comes from the directory ``inherited_from`` (empty for the root), with multiple licenses joined
    by ``AND``. ``license`` is ``own_license``, falling back to ``inherited_license``. Cosine ties
    go to the smaller identifier. Null or empty text matches nothing, and files with a null repo or
    path neither inherit nor propagate licenses. Ids may be null or duplicated; other columns are
    not read.
    """
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    filename = coalesce(try_element_at(segments, lit(-1)), lit(""))
    parsed_df = files_df.select(
        "doc_id",
        "repo",
        "path",
        _path_prefix(segments, greatest(size(segments) - 1, lit(0))).alias("folder"),
        filename.rlike(_LICENSE_FILE).alias("is_license"),
        "text",
    )
    matches_df = _with_best_matches(
        parsed_df, templates or standard_templates(), min_cosine
    )
    own_license = coalesce("own_license", when(col("is_license"), UNRECOGNISED))
    scanned_df = checkpoint(matches_df.withColumn("own_license", own_license))
    return join_salted(
        scanned_df, _resolve_inherited_licenses(scanned_df), ["repo", "folder"]
    ).select(
        "doc_id",
        "repo",
        "path",
        coalesce("own_license", "inherited_license").alias("license"),
        "own_license",
        "cosine",
        "inherited_license",
        "inherited_from",
    )


def _path_prefix(segments: Column, depth: Column) -> Column:
    return array_join(F.slice(segments, 1, depth), "/")


def _with_best_matches(
    files_df: DataFrame, templates: Sequence[Template], min_cosine: float
) -> DataFrame:
    """Replace ``text`` with ``own_license`` and ``cosine``, without shuffling the text."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates hold more than {MAX_TEMPLATE_CHARS} characters"
        )
    index = TemplateIndex(templates)

    def match_batches(batches: Batches) -> Batches:
        for batch in batches:
            matches = [
                index.best_match(text.as_py(), is_license.as_py(), min_cosine)
                for text, is_license in zip(batch["text"], batch["is_license"])
            ]
            yield (
                batch.drop_columns("text")
                .append_column(
                    "own_license", pa.array([name for name, _ in matches], pa.string())
                )
                .append_column(
                    "cosine", pa.array([cosine for _, cosine in matches], pa.float64())
                )
            )

    passthrough_ddl = files_df.drop("text").schema.toDDL()
    return map_batches(
        files_df, match_batches, f"{passthrough_ddl}, own_license string, cosine double"
    )


def _resolve_inherited_licenses(files_df: DataFrame) -> DataFrame:
    """Resolve licenses for each directory with files, from itself or its nearest licensed ancestor."""
    declared_license = when(col("is_license"), col("own_license"))
    folders_df = checkpoint(
        files_df.dropna(subset=["repo", "folder"])
        .groupBy("repo", "folder")
        .agg(
            count("*").alias(KEY_COUNT_COLUMN),
            sort_array(collect_set(declared_license)).alias("licenses"),
        )
    )
    segments = array_remove(split("folder", "/"), "")
    depths = sequence(lit(0), size(segments))
    ancestors_df = folders_df.select(
        "repo",
        "folder",
        col(KEY_COUNT_COLUMN).alias("n_files"),
        explode(transform(depths, lambda depth: _path_prefix(segments, depth))).alias(
            "above"
        ),
    )
    licensed_df = folders_df.filter("size(licenses) > 0").selectExpr(
        "repo", "folder AS above", "licenses"
    )
    key_counts_df = ancestors_df.groupBy("repo", "above").agg(
        count("*").alias(KEY_COUNT_COLUMN)
    )
    license_lookup_df = checkpoint(licensed_df.join(key_counts_df, ["repo", "above"]))
    # Ancestor paths are prefixes of one another, so the nearest one sorts last.
    return checkpoint(
        join_salted(ancestors_df, license_lookup_df, ["repo", "above"])
        .withColumn("above", when(col("licenses").isNotNull(), col("above")))
        .groupBy("repo", "folder", col("n_files").alias(KEY_COUNT_COLUMN))
        .agg(
            array_join(max_by("licenses", "above"), " AND ").alias("inherited_license"),
            F.max("above").alias("inherited_from"),
        )
    )
