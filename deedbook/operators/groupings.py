"""Concurrent group-by aggregations over a single table.

Each aggregation scans only the columns it needs and uses its own narrow grouping keys. A shared
scan would duplicate every row once per aggregation with the combined keys, which costs far more
than rescanning.
"""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame

from deedbook.operators.quantiles import Metric, aggregate
from deedbook.operators.reshape import evaluate_once, with_rollup_rows
from deedbook.storage.scratch import checkpoint

MAX_CONCURRENT_GROUPINGS = 8


@dataclass(frozen=True)
class AggregationSpec:
    """Metrics (``figures``) to aggregate by ``keys``, over source and ``derived`` columns.

    Rows with a null key are excluded. If ``pooled`` names a key, rollup rows are added with that
    key set to ``ALL``.
    """

    keys: Mapping[str, Column]
    figures: Mapping[str, Metric]
    derived: Mapping[str, Column] = field(default_factory=dict)
    pooled: str | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Apply this aggregation to ``df``."""
        keyed_df = evaluate_once(
            df.withColumns({**self.derived, **self.keys}), list(self.keys)
        )
        input_df = with_rollup_rows(keyed_df, self.pooled) if self.pooled else keyed_df
        return aggregate(input_df, list(self.keys), **self.figures)


def aggregate_concurrently(
    df: DataFrame, specs: Mapping[str, AggregationSpec]
) -> dict[str, DataFrame]:
    """Run the aggregations concurrently and return their checkpointed results by name."""

    @inheritable_thread_target(df.sparkSession)
    def run_aggregation(spec: AggregationSpec) -> DataFrame:
        return checkpoint(spec.of(df))

    with ThreadPoolExecutor(MAX_CONCURRENT_GROUPINGS) as pool:
        return dict(zip(specs, pool.map(run_aggregation, specs.values())))
