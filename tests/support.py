"""Helpers for building small archives and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from streamguard.plans.statements import get_sql_statements, with_parsed_feeds
from streamguard.sources import schemas
from streamguard.sources.feeds import read_parquet_stream
from streamguard.streaming.runtime import Job

BASE_TIME = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
SQL_STATEMENTS = get_sql_statements()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIME`, which is aligned to the hour."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_access_row(
    line: str | None, ts: float | None, arrived: float | None = None
) -> tuple:
    """Build a line feed row. The arrival time defaults to the event time `ts`."""
    return line, None if ts is None else at(ts), at(ts if arrived is None else arrived)


def make_access_burst(
    line: str, ts: float, count: int = 10, arrived: float | None = None
) -> list[tuple]:
    """Build `count` access rows spaced 100 ms apart."""
    return [make_access_row(line, ts + index / 10, arrived) for index in range(count)]


def make_record(
    product_id: str,
    score: float,
    event_time: float,
    arrived: float | None = None,
    sender: str | None = None,
) -> tuple:
    """Build the (key, value, arrival time) of a message whose score comes entirely from its bookmark field."""
    value = f"{product_id}::0::0::{score}::0::{int(at(event_time).timestamp() * 1000)}"
    return (
        sender and sender.encode(),
        value.encode(),
        at(event_time if arrived is None else arrived),
    )


def make_topic_rows(records: Iterable[tuple], first_offset: int = 0) -> list[tuple]:
    """Build message feed rows from the records, in a single partition with consecutive offsets."""
    return [(offset, 0, *record) for offset, record in enumerate(records, first_offset)]


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def add_parquet_file(folder: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file to `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(folder.iterdir())):04}.parquet"
    pq.write_table(table, folder / "_draft")
    (folder / "_draft").rename(folder / file_name)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


class FileStreamSource:
    """A streaming source where each `send` call adds one file, and therefore one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str) -> None:
        folder.mkdir()
        self._folder = folder
        self._schema = schema
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def send(self, rows: Sequence[tuple], job: Job | None = None) -> None:
        """Append the rows and, if `job` is given, wait until it has processed them."""
        add_parquet_file(self._folder, make_arrow_table(self._schema, rows))
        if job:
            job.catch_up()


class CollectingSink:
    """A sink that collects the rows of each micro-batch in memory."""

    def __init__(self) -> None:
        self.batches: dict[int, list[tuple]] = {}

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.batches[batch_id] = rows_of(batch_df)

    def take(self) -> list[tuple]:
        """Return and clear the rows collected since the last call."""
        return [
            row
            for batch_id in sorted(self.batches)
            for row in self.batches.pop(batch_id)
        ]


def count_state_rows(job: Job) -> int:
    """Count the rows in a job's state stores after its latest batch."""
    return sum(
        operator.numRowsTotal
        for query in job.queries.values()
        for operator in query.lastProgress.stateOperators
    )


def append_rows(archive: Path, **tables: Sequence[tuple]) -> str:
    """Append rows to an archive's tables. Missing tables are created, empty if no rows are given for them."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        folder = archive / f"{name}.parquet"
        if name in tables or not folder.exists():
            add_parquet_file(folder, make_arrow_table(schema, tables.get(name, [])))
    return str(archive)


def run_sql(archive: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            path = Path(archive, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement))


def select(archive: str, sql: str) -> list[tuple]:
    """Run a SQL query against the archive's tables and parsed feeds, and return its rows."""
    return rows_of(run_sql(archive, with_parsed_feeds(sql)))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (_cast_to_utc(column).to_pylist() for column in table.columns)
    return sorted(
        zip(*columns), key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_scanned_rows(executed_df: DataFrame) -> int:
    """Count the rows output by the Parquet scans of `executed_df`, which must already have been collected."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_scan_rows(executed_df._jdf.queryExecution().executedPlan())


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual_rows = sorted(rows_of(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"found {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(query_name: str, actual: pa.Table, archive: str) -> None:
    """Assert that a query result has the same columns, types and rows as its reference SQL."""
    expected = run_sql(archive, SQL_STATEMENTS[query_name])
    assert actual.column_names == expected.column_names
    assert [_cast_to_utc(column).type for column in actual] == [
        _cast_to_utc(column).type for column in expected
    ]
    assert_rows_equal(_with_parsed_json(actual), rows_of(_with_parsed_json(expected)))


def _with_parsed_json(table: pa.Table) -> pa.Table:
    """Parse the metrics in `msg_value` as numbers for comparison, because engines format doubles differently."""
    if "msg_value" not in table.column_names:
        return table
    payloads = table["msg_value"].to_pylist()
    table = table.drop_columns("msg_value").append_column(
        "head", [[payload.rpartition(',"avg"')[0] for payload in payloads]]
    )
    for field in ("avg", "now"):
        table = table.append_column(
            field, [[float(json.loads(payload)[field].strip()) for payload in payloads]]
        )
    return table


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    is_tz_aware = pa.types.is_timestamp(column.type) and column.type.tz
    return column.cast(_ARROW_TYPES["timestamp"]) if is_tz_aware else column


def _row_sort_key(row: tuple) -> list[tuple]:
    non_float_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return non_float_key + [(True, value) for value in row if isinstance(value, float)]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
