"""Refresh the dashboard from CSV extracts in three materialized, resumable stages.

A journal in the output folder records the input fingerprint and its completed stages. That list is
truncated before a stage starts, so partial or stale output is never treated as complete.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deedbook.jobs import analysis_table, dashboard_export
from deedbook.jobs.extraction import SNAPSHOT
from deedbook.jobs.support import REJECTED_LINES, log, write_tables
from deedbook.schemas import RAW_SALES
from deedbook.sources.extracts import fingerprint, open_extracts
from deedbook.sources.tables import OutputFolder
from deedbook.storage.journal import Journal
from deedbook.storage.location import Location


class Stage(NamedTuple):
    """A refresh stage and the tables it writes to the output folder."""

    name: str
    tables: Sequence[str]
    run: Callable[[], object]


def run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run any incomplete stages and return the published borough KPI table."""
    output = OutputFolder(spark, target, source)
    input_fingerprint = fingerprint(spark, source)
    stages = [
        Stage(
            "snapshot",
            [SNAPSHOT, REJECTED_LINES],
            lambda: _write_snapshot(spark, source, output),
        ),
        Stage(
            "analysis",
            [analysis_table.TABLE],
            lambda: analysis_table.run(spark, output.path(SNAPSHOT), target),
        ),
        Stage(
            "dashboard",
            dashboard_export.TABLES,
            lambda: dashboard_export.run(
                spark, output.path(analysis_table.TABLE), target
            ),
        ),
    ]
    journal = Journal(Location(spark, target) / "_progress")
    version, entry = journal.latest()
    finished = entry["finished"] if entry.get("input") == input_fingerprint else []
    for index, stage in enumerate(stages):
        if stage.name in finished and all(map(output.is_complete, stage.tables)):
            log.info("stage %s is up to date", stage.name)
            continue
        log.info("running stage %s", stage.name)
        finished = finished[:index]
        version = journal.append(
            version, {"input": input_fingerprint, "finished": finished}
        )
        stage.run()
        finished.append(stage.name)
        version = journal.append(
            version, {"input": input_fingerprint, "finished": finished}
        )
    return dashboard_export.read_borough_kpis(spark, target)


def _write_snapshot(spark: SparkSession, source: str, output: OutputFolder) -> None:
    extracts = open_extracts(spark, source)
    tables = {
        SNAPSHOT: lambda: extracts.records().selectExpr(*RAW_SALES),
        REJECTED_LINES: extracts.rejects,
    }
    write_tables(spark, output.write_parquet, tables)
