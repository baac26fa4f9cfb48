"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.session import build_session
from reelrank.sources.filesystem import SharedPath
from reelrank.sources.tables import SCHEMAS


def start_session() -> SparkSession:
    """Start a local SparkSession tuned for many small jobs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.ui.retainedStages": "100000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(directory: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables as Parquet. Tables with no rows provided are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, contents_by_path: Mapping[str, str]) -> str:
    """Write text files at paths relative to ``directory``, preserving line endings."""
    for relative_path, text in contents_by_path.items():
        (directory / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (directory / relative_path).write_bytes(text.encode())
    return str(directory)


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass
class ExecutionStats:
    """Spark execution metrics for a code block, including eager actions. ``plans`` holds all physical plans."""

    jobs: int = 0
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    scratch_tables: int = 0
    plans: tuple[str, ...] = ()


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionStats]:
    """Collect metrics for a code block from Spark's status stores. The yielded stats are populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    stats = ExecutionStats()
    sql_store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_seq) -> list:
        return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq))

    def get_latest_ids() -> tuple[int, int]:
        spark_context.listenerBus().waitUntilEmpty()
        return (
            spark_context.statusStore().jobsList(None).head().jobId(),
            sql_store.executionsList().last().executionId(),
        )

    spark.range(1).collect()
    baseline_job_id, baseline_query_id = get_latest_ids()
    yield stats
    last_job_id, last_query_id = get_latest_ids()
    jobs = [
        spark_context.statusStore().job(job_id + 1)
        for job_id in range(baseline_job_id, last_job_id)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in to_list(job.stageIds())}
    for stage in map(spark_context.statusStore().lastStageAttempt, stage_ids):
        stats.read_rows += stage.inputRecords()
        stats.shuffled_rows += stage.shuffleWriteRecords()
        stats.shuffled_bytes += stage.shuffleWriteBytes()
    executions = (
        sql_store.execution(query_id + 1)
        for query_id in range(baseline_query_id, last_query_id)
    )
    stats.jobs, stats.plans = len(jobs), tuple(
        execution.get().physicalPlanDescription() for execution in executions
    )
    stats.scratch_tables = sum(
        "InsertIntoHadoopFsRelationCommand" in plan for plan in stats.plans
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorting by non-float values first so the order is robust to floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | pa.Table, expected, tolerance: float = 1e-8
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, column order and rows."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_rows(actual, collect_sorted_rows(expected))


def run_concurrently(
    jobs: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future[pa.Table]]:
    """Run independent jobs in a thread pool, since small jobs mostly wait. Each future captures its job's exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=job: job().toArrow())
            for name, job in jobs.items()
        }


def read_finite_ratings(
    input_dir: str, table: str = "ratings", where: str = "true"
) -> list[tuple]:
    """Return the ``(user_id, item_id, rating)`` rows that have a finite rating and match a DuckDB predicate."""
    return collect_sorted_rows(
        run_sql(
            f"SELECT user_id, item_id, rating FROM {table} WHERE isfinite(rating) AND {where}",
            input_dir,
        )
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def stop_before_publishing(name: str) -> Iterator[None]:
    """Inject and expect a failure after the output directory ``name`` is staged but before it is published."""
    original_rename = SharedPath.rename

    def failing_rename(staging_path: SharedPath, target_path: SharedPath) -> None:
        if str(target_path).endswith(name):
            raise RuntimeError("stopped on purpose")
        original_rename(staging_path, target_path)

    with patch.object(SharedPath, "rename", failing_rename), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
