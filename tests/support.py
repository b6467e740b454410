"""Test helpers for building small DataFrames and comparing results."""

import io
import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlens import schemas
from airlens.schemas import TableSpec
from airlens.session import build_session

DATA_TABLES = (
    schemas.CITY_CSV_LINES,
    schemas.CITIES,
    schemas.GEOCODING_CACHE,
    schemas.GEOCODE_RESPONSES,
    schemas.HISTORY_RESPONSES,
    schemas.RAW_RESPONSES,
    schemas.BATCH_ROWS,
    schemas.OBSERVATIONS,
    schemas.ETL_RUNS,
    schemas.RUN_STATUS_EVENTS,
    schemas.RUN_REQUESTS,
    schemas.PURGE_REQUESTS,
)
START = datetime(2025, 3, 1, tzinfo=UTC)
DEFAULT_LOCATION = {
    "run_key": 1,
    "city_id": 1,
    "city": 'Åby "東"',
    "country_code": "SE",
    "lat": 1,
    "lon": 2,
    "geo_id": "aby",
}


def start_session() -> SparkSession:
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Far from UTC, with a DST transition in the test data: results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def day(offset: int) -> date:
    return hour(24 * offset).date()


def table(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping], **defaults
) -> DataFrame:
    """Build a DataFrame with the table's schema. Columns missing from both a row and ``defaults`` are null."""

    def cast_value(value, data_type: str):
        if value is None:
            return None
        if data_type.startswith("decimal"):
            return Decimal(str(value))
        return float(value) if data_type == "double" else value

    data = [
        {
            name: cast_value({**defaults, **row}.get(name), dtype)
            for name, dtype in spec.columns.items()
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(data, to_arrow_schema(StructType.fromDDL(spec.ddl)))
    )


def observations(spark: SparkSession, rows: Iterable[Mapping], **defaults) -> DataFrame:
    location = {
        "geo_id": "aby",
        "city_id": 1,
        "city": "Aby",
        "country_code": "SE",
        "lat": 1,
        "lon": 2,
    }
    return table(spark, schemas.OBSERVATIONS, rows, **{**location, **defaults})


def exports(spark: SparkSession, *rows: Mapping) -> DataFrame:
    rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    return table(
        spark,
        schemas.BATCH_ROWS,
        rows_with_ids,
        ts=hour(0),
        exported_at=hour(50),
        **DEFAULT_LOCATION,
    )


def item(hour_offset: float, aqi: int | None = None, **components: float) -> dict:
    return {
        "dt": int(hour(hour_offset).timestamp()),
        "main": {"aqi": aqi},
        "components": components,
    }


def payload(*items: dict) -> str:
    return json.dumps({"list": items})


def write_data_folder(
    spark: SparkSession, folder: Path, tables: Mapping[str, DataFrame]
) -> str:
    """Write all data tables to ``folder`` as Parquet, using an empty table for any not in ``tables``."""
    for spec in DATA_TABLES:
        df = tables[spec.name] if spec.name in tables else table(spark, spec, [])
        pq.write_table(df.toArrow(), folder / f"{spec.name}.parquet")
    return str(folder)


def evaluate(
    spark: SparkSession, expression: Column, schema: str, samples: Iterable
) -> list:
    """Evaluate the expression for each sample. A sample is a tuple, or a scalar for a single-column schema."""
    rows = [
        (index, *(sample if isinstance(sample, tuple) else [sample]))
        for index, sample in enumerate(samples)
    ]
    result_df = spark.createDataFrame(rows, f"place int, {schema}").select(
        "place", expression.alias("result")
    )
    return [row["result"] for row in records(result_df, "place")]


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


@contextmanager
def rewritten_days(folder: str | Path) -> Iterator[list[date]]:
    """Yield a list that is populated on exit with the dates of the partitions whose files changed."""
    days = []
    files_before = set(Path(folder).rglob("part-*"))
    yield days
    changed_files = files_before ^ set(Path(folder).rglob("part-*"))
    days += sorted(
        {
            date.fromisoformat(file.parent.name.partition("=")[2])
            for file in changed_files
        }
    )


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job_ids = []
    first_job_id = scheduler.numTotalJobs()
    yield job_ids
    job_ids += range(first_job_id, scheduler.numTotalJobs())


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def crash_on_call(target: object, method_name: str):
    """Return a patch that makes the method raise ``SimulatedCrash`` instead of running."""
    return mock.patch.object(target, method_name, side_effect=SimulatedCrash)


def records(rows: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC regardless of the system time zone."""
    collected = rows.toArrow().to_pylist()
    return sorted(
        collected,
        key=lambda row: [(row[name] is not None, row[name]) for name in sort_columns],
    )


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (or scalars for a single column), sorted with nulls first."""
    collected = [
        tuple(row.values()) for row in records(rows.select(*columns), *columns)
    ]
    return collected if len(columns) > 1 else [value for (value,) in collected]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in DATA_TABLES:
            path = Path(data_dir, f"{spec.name}.parquet")
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles use a tolerance to allow for summation order."""
    left, right = (
        _to_sorted_pandas(rows.toArrow() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    pd.testing.assert_frame_equal(left, right, check_exact=False, rtol=1e-9, atol=1e-9)
    non_float_columns = [
        name
        for name, dtype in left.dtypes.items()
        if not pa.types.is_floating(dtype.pyarrow_dtype)
    ]
    pd.testing.assert_frame_equal(
        left[non_float_columns], right[non_float_columns], check_exact=True
    )


def _to_sorted_pandas(rows: pa.Table) -> pd.DataFrame:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype) and dtype.tz:
            return pa.timestamp("us", "UTC")
        return pa.string() if dtype in (pa.large_string(), pa.string_view()) else dtype

    rows = rows.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in rows.schema])
    )
    sort_fields = sorted(
        rows.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return rows.sort_by([(field.name, "ascending") for field in sort_fields]).to_pandas(
        types_mapper=pd.ArrowDtype
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
