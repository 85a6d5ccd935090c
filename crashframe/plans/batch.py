"""The standard crash report: all ten analyses over one load of the tables.

Steps, in order:

1. check the output format and that every analysis has an output folder;
2. check that every column the analyses read is present (naming any gap);
3. remove exact repeated rows from each of the six tables once, storing the
   distinct rows as Parquet in the run's work folder (this cuts the lineage,
   so a lost executor re-reads files rather than repeating the shuffle);
4. run each analysis over the stored tables and write its result to its own
   folder, replacing earlier output.

A rerun with the same inputs rewrites every output with identical rows, so
a run stopped midway is repaired by running it again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crashframe.plans.analyses import STANDARD_ANALYSES
from crashframe.schema import TABLE_NAMES
from crashframe.session import path_exists
from crashframe.sources.concurrency import counted, run_concurrently
from crashframe.sources.sink import check_format, write_table
from crashframe.sources.tables import CrashTables, read_table, store_distinct
from crashframe.sources.validate import check_required_columns


def check_outputs(outputs: Mapping[str, str], fmt: str) -> str:
    """Validate the output settings before anything is written."""
    name = check_format(fmt)
    missing = [a for a in STANDARD_ANALYSES if not outputs.get(a)]
    if missing:
        raise ValueError(f"no output folder for: {', '.join(missing)}")
    paths = sorted(re.sub("/+", "/", outputs[a]).rstrip("/") + "/" for a in STANDARD_ANALYSES)
    if any(after.startswith(before) for before, after in zip(paths, paths[1:])):
        raise ValueError("each analysis needs its own output folder, outside the others'")
    return name


def run_crash_report(spark: SparkSession, tables: CrashTables, outputs: Mapping[str, str],
                     work_dir: str, fmt: str = "parquet", workers: int = 4) -> DataFrame:
    """Run the ten analyses once over deduplicated tables and write each result.

    The analyses are independent, so their writes are submitted as
    concurrent jobs; each counts its rows while writing.  Returns one row per
    analysis with the number of rows written.
    """
    name = check_outputs(outputs, fmt)
    check_required_columns(tables)
    stored = store_distinct(tables, f"{work_dir.rstrip('/')}/distinct",
                            [n for n in TABLE_NAMES if n in tables.names], workers)

    def write(analysis: str):
        def run() -> tuple[str, int]:
            result, rows = counted(STANDARD_ANALYSES[analysis](stored), f"rows_{analysis}")
            write_table(result, outputs[analysis], name)
            return analysis, rows.get["rows"]
        return run

    counts = run_concurrently([write(a) for a in STANDARD_ANALYSES], workers)
    return spark.createDataFrame(counts, "analysis string, row_count bigint")


def report_from_settings(spark: SparkSession, settings_path: str, work_dir: str) -> DataFrame:
    """Run the report as a JSON settings file says.

    ``inputs`` maps each of the six tables to its path and ``outputs`` each
    analysis to its folder; ``format`` is that of the results.  Inputs are CSV
    with a header line unless ``input_format`` names another format, and
    ``multi_line`` allows line breaks in quoted fields.  A missing input stops
    the run before anything is written.
    """
    settings = json.loads("\n".join(r.value for r in spark.read.text(settings_path, wholetext=True).collect()))
    inputs = settings.get("inputs", {})
    absent = [name for name in TABLE_NAMES if not inputs.get(name) or not path_exists(spark, inputs[name])]
    if absent:
        raise FileNotFoundError("no input for: " + ", ".join(f"{name} ({inputs.get(name)})" for name in absent))
    tables = CrashTables({name: read_table(spark, inputs[name], name, settings.get("input_format", "csv"),
                                           settings.get("multi_line", False)) for name in TABLE_NAMES})
    return run_crash_report(spark, tables, settings.get("outputs", {}), work_dir, settings.get("format", "parquet"))


def default_outputs(root: str) -> dict[str, str]:
    """One output folder per analysis below ``root``, named after it."""
    return {a: f"{root.rstrip('/')}/{a}" for a in STANDARD_ANALYSES}


def _analysis_sql():
    from crashframe.plans import analyses

    return {a: getattr(analyses, f"{a.upper()}_SQL") for a in STANDARD_ANALYSES}


# Rows each of the ten results holds, stated in SQL over the raw tables.
CRASH_REPORT_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS analysis, (SELECT CAST(count(*) AS BIGINT) FROM ({sql}) x) AS row_count"
    for a, sql in _analysis_sql().items())
