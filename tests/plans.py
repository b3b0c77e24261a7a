"""Helpers for inspecting physical plans, including those of a job's intermediate tables."""

import re
from collections.abc import Callable, Iterator
from typing import TypeVar
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter

Note = TypeVar("Note")


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def get_final_plan(result: DataFrame) -> str:
    result.collect()
    return plan_of(result).partition("== Initial Plan ==")[0]


def describe_job_steps(
    job: Callable[[], DataFrame], describe: Callable[[DataFrame], Note]
) -> list[Note]:
    """Run a job and apply ``describe`` to each table it writes, in order, then to its result."""
    descriptions = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        descriptions.append(describe(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        result = job()
    return [*descriptions, describe(result)]


def collect_job_plans(job: Callable[[], DataFrame]) -> list[str]:
    """Return the physical plan of each table a job writes, in order, then that of its result."""
    return describe_job_steps(job, plan_of)


def get_scanned_columns(table: str, *plans: str) -> list[list[str]]:
    """Return the columns read by each scan of an input table."""
    scans = re.findall(
        rf"FileScan parquet \[(.*?)\].*/{table}\.parquet\]", "\n".join(plans)
    )
    return [re.sub(r"#\w+", "", scan).split(",") for scan in scans]


def get_scan_metric(result: DataFrame, metric: str) -> int:
    """Run a query consisting of one filtered scan and return a metric such as ``numFiles``."""
    result.collect()
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(metric).value()


def scanned(result: DataFrame, path: str = "", metric: str = "numOutputRows") -> int:
    """Run a query and sum ``metric`` over all file scans whose location contains ``path``."""
    result.collect()
    scans = _iter_file_scans(result._jdf.queryExecution().executedPlan())
    matching = (
        scan
        for scan in scans
        if path in scan.relation().location().rootPaths().toString()
    )
    return sum(scan.metrics().apply(metric).value() for scan in matching)


def _iter_file_scans(plan: JavaObject) -> Iterator[JavaObject]:
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        node_type = leaf.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            yield leaf
        elif node_type == "AdaptiveSparkPlanExec":
            yield from _iter_file_scans(leaf.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from _iter_file_scans(leaf.plan())
