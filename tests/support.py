"""Helpers for building small inputs and comparing results."""

import json
import os
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botsieve.folders import Folder
from botsieve.operators.joins import BROADCAST_BYTES_CONF
from botsieve.schemas import WEB_REQUESTS_SCHEMA
from botsieve.sources.feeds import ParquetFeed, Source
from botsieve.sources.tables import TABLE_SCHEMAS, table_path
from botsieve.streaming.collector import Deployment
from botsieve.streaming.job import StreamJob

# 2024-10-27 00:00 UTC, aligned with every window and time bucket boundary of the default rule.
MIDNIGHT = 1_729_987_200
PAGE = "https://www.example.com/a"

NO_BROADCASTS = {
    BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Hit(NamedTuple):
    """A web request with its arrival time."""

    ip: str | None
    time: int | None
    arrival: float
    kind: str | None = "click"
    url: str | None = PAGE

    def record(self) -> str:
        return json.dumps(
            {
                "eventTime": self.time,
                "eventType": self.kind,
                "ip": self.ip,
                "url": self.url,
            }
        )


def hits(
    count: int,
    ip: str,
    offset_s: int,
    arrival: float | None = None,
    **fields: str | None,
) -> list[Hit]:
    """Build identical requests. Times are in seconds since ``MIDNIGHT``, and arrival defaults to the event time."""
    return count * [
        Hit(
            ip,
            MIDNIGHT + offset_s,
            MIDNIGHT + (offset_s if arrival is None else arrival),
            **fields,
        )
    ]


def to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def as_requests(traffic: Iterable[Hit], first_id: int = 0) -> list[tuple]:
    return [
        (n, hit.ip, hit.time, hit.kind, hit.url, to_utc_datetime(hit.arrival))
        for n, hit in enumerate(traffic, first_id)
    ]


def as_messages(
    traffic: Iterable[Hit], first_offset: int = 0, partition: int = 0
) -> list[tuple]:
    return [
        (partition, n, to_utc_datetime(hit.arrival), hit.record().encode())
        for n, hit in enumerate(traffic, first_offset)
    ]


def format_log(traffic: Iterable[Hit]) -> str:
    return "[" + "".join(f"{hit.record()},\n" for hit in traffic) + "]"


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_requests_df(
    spark: SparkSession, traffic: Iterable[Hit], first_id: int = 0
) -> DataFrame:
    return create_df(spark, as_requests(traffic, first_id), WEB_REQUESTS_SCHEMA)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
            row_group_size=5000,
        )
    return str(data_dir)


class MicroBatchFeed(ParquetFeed):
    """A feed in which every call to ``add`` or ``send`` becomes one micro-batch."""

    def __init__(self, spark: SparkSession, parent_dir: Path, schema: str) -> None:
        super().__init__(spark, str(parent_dir / "inbox"), schema, max_files=1)
        Path(self.path).mkdir()
        self.files = self.rows = 0

    def add(self, rows: Sequence[tuple]) -> None:
        staging_path = Path(self.path, "_next")
        pq.write_table(arrow_table(rows, self.schema), staging_path)
        os.utime(staging_path, (MIDNIGHT + self.files, MIDNIGHT + self.files))
        staging_path.rename(Path(self.path, f"{self.files}.parquet"))
        self.files += 1
        self.rows += len(rows)

    def send(self, traffic: Iterable[Hit]) -> None:
        self.add(
            (as_requests if self.schema == WEB_REQUESTS_SCHEMA else as_messages)(
                traffic, self.rows
            )
        )


@contextmanager
def running_live(
    spark: SparkSession, job: StreamJob | Deployment, source: Source
) -> Iterator[None]:
    """Run a job in the background. On exit, stop one of its queries and assert that the whole job shuts down."""
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, source, every_s=1)
        try:
            yield
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        future.result(timeout=60)
    assert not spark.streams.active


def wait_until(condition: Callable[[], bool], timeout_s: float = 90) -> None:
    deadline = time.monotonic() + timeout_s
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:5]}; {len(missing)} missing: {missing[:5]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.sql("SET timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


@contextmanager
def failing_write(target: str, published: bool = False) -> Iterator[None]:
    """Inject and expect a crash before a path containing ``target`` is committed, or after it if ``published``."""
    original_move_to = Folder.move_to

    def failing_move_to(folder: Folder, destination: Folder) -> None:
        should_fail = f"/{target}" in destination.path
        if published or not should_fail:
            original_move_to(folder, destination)
        if should_fail:
            raise OSError("simulated crash")

    with mock.patch.object(Folder, "move_to", failing_move_to), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
