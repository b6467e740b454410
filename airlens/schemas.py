"""Schemas, natural keys and foreign keys for the warehouse tables and input feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

# The provider's pollutant keys, in reporting order. All are in µg/m³.
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "nh3", "pm2_5", "pm10")
MEASURES = ("aqi", *POLLUTANTS)

COORDINATE_TYPE = "decimal(9,6)"
MEASURE_TYPE = "decimal(12,4)"
# Enough precision for the score of any row that can be stored.
SCORE_TYPE = "decimal(16,4)"

CITY_KEY = ("city", "country_code", "state")
GOLD_KEY = ("geo_id", "ts")
# Deduplication order for exported rows: per location and hour, the row with the highest values is current.
EXPORT_ORDER = ("exported_at", "row_id")

LINEAGE_COLUMNS = ("run_key", "raw_response_id", "city_id")
DERIVED_COLUMNS = ("pm2_5_24h_avg", "aqi_category", "risk_score")
READING_COLUMNS = ("ts", "city", "country_code", "lat", "lon", "geo_id", *MEASURES)
DASHBOARD_COLUMNS = (*READING_COLUMNS, *DERIVED_COLUMNS)
BATCH_COLUMNS = (*LINEAGE_COLUMNS, *DASHBOARD_COLUMNS)
RUN_COUNTS = ("city_count", "raw_response_count", "gold_row_count")
# Partition column for tables and exports that are partitioned by UTC day.
DAY_PARTITION_COLUMN = "utc_day"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, natural key and storage layout.

    ``day_column`` is the timestamp used to partition the table by UTC day, and ``id_column`` is the surrogate key,
    if any. ``bucketed_by`` is an optional bucketing column, and ``looked_up_by`` lists the columns used for point
    lookups. ``compression`` defaults to the session's codec.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    day_column: str | None = None
    id_column: str = "id"
    bucketed_by: str | None = None
    looked_up_by: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def parquet_options(self) -> dict[str, str]:
        """Parquet writer options for compression and for Bloom filters on the lookup columns, sized per row group."""
        bloom_filter_keys = [
            f"parquet.bloom.filter.enabled#{name}" for name in self.looked_up_by
        ]
        codec_options = {"compression": self.compression} if self.compression else {}
        return codec_options | dict.fromkeys(
            ["parquet.bloom.filter.adaptive.enabled", *bloom_filter_keys], "true"
        )


class ForeignKey(NamedTuple):
    """A foreign key constraint: non-null values of ``column`` in ``child`` should exist in ``parent``."""

    child: TableSpec
    column: str
    parent: TableSpec
    parent_column: str = "id"


CITIES = TableSpec(
    "cities",
    {
        "id": "bigint",
        "city": "string",
        "country_code": "string",
        "state": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=CITY_KEY,
)

GEOCODING_CACHE = TableSpec(
    "geocoding_cache",
    {
        "id": "bigint",
        "city_id": "bigint",
        "query_text": "string",
        "lat": COORDINATE_TYPE,
        "lon": COORDINATE_TYPE,
        "provider_name": "string",
        "provider_state": "string",
        "provider_country": "string",
        "fetched_at": "timestamp",
        "created_at": "timestamp",
    },
    key=("city_id",),
)

ETL_RUNS = TableSpec(
    "etl_runs",
    {
        "id": "bigint",
        "run_id": "string",
        "source": "string",
        "history_hours": "int",
        "window_start_utc": "timestamp",
        "window_end_utc": "timestamp",
        "started_at": "timestamp",
        "created_at": "timestamp",
    },
    key=("run_id",),
)

RUN_STATUS_EVENTS = TableSpec(
    "run_status_events",
    {
        "seq": "bigint",
        "run_id": "string",
        "status": "string",
        **dict.fromkeys(RUN_COUNTS, "bigint"),
        "error_message": "string",
        "finished_at": "timestamp",
    },
    key=("seq",),
    id_column="seq",
)

RAW_RESPONSES = TableSpec(
    "raw_responses",
    {
        "id": "bigint",
        "run_key": "bigint",
        "city_id": "bigint",
        "geo_id": "string",
        "lat": COORDINATE_TYPE,
        "lon": COORDINATE_TYPE,
        "request_url": "string",
        "request_start_utc": "timestamp",
        "request_end_utc": "timestamp",
        "status_code": "int",
        "record_count": "int",
        "payload_json": "string",
        "fetched_at": "timestamp",
        "created_at": "timestamp",
    },
    key=("city_id", "request_start_utc", "request_end_utc"),
    day_column="request_end_utc",
    looked_up_by=("id", "run_key", "city_id"),
    compression="zstd",
)


def _hourly_columns(coordinate_type: str, pollutant_type: str) -> dict[str, str]:
    return {
        **dict.fromkeys(LINEAGE_COLUMNS, "bigint"),
        "ts": "timestamp",
        "city": "string",
        "country_code": "string",
        "lat": coordinate_type,
        "lon": coordinate_type,
        "geo_id": "string",
        "aqi": "int",
        **dict.fromkeys(POLLUTANTS, pollutant_type),
    }


# The curated ("gold") table: one scored row per location and hour.
GOLD = TableSpec(
    "observations",
    {
        "id": "bigint",
        **_hourly_columns(COORDINATE_TYPE, MEASURE_TYPE),
        "pm2_5_24h_avg": MEASURE_TYPE,
        "aqi_category": "string",
        "risk_score": SCORE_TYPE,
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=GOLD_KEY,
    day_column="ts",
    bucketed_by="geo_id",
    looked_up_by=("geo_id", *LINEAGE_COLUMNS),
    compression="zstd",
)

# The gold table as supplied in an input data directory, without the derived columns.
OBSERVATIONS = replace(
    GOLD,
    columns={
        name: data_type
        for name, data_type in GOLD.columns.items()
        if name not in DERIVED_COLUMNS
    },
)

# Scored output of the transform: unrounded, without a surrogate key or audit timestamps.
SCORED_ROWS = TableSpec(
    "scored_rows",
    {
        **_hourly_columns(COORDINATE_TYPE, "double"),
        "pm2_5_24h_avg": "double",
        "aqi_category": "string",
        "risk_score": "double",
    },
    key=GOLD_KEY,
    day_column="ts",
)

BATCH_ROWS = TableSpec(
    "batch_rows",
    {
        "row_id": "bigint",
        **_hourly_columns("double", "double"),
        "exported_at": "timestamp",
    },
    key=GOLD_KEY,
)

CITY_CSV_LINES = TableSpec(
    "city_csv_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    key=("file_name", "line_no"),
)

GEOCODE_RESPONSES = TableSpec(
    "geocode_responses",
    {
        "response_id": "bigint",
        "query_text": "string",
        "fetched_at": "timestamp",
        "candidates": "array<struct<lat:double, lon:double, name:string, state:string, country:string>>",
    },
    key=("query_text",),
)

HISTORY_RESPONSES = TableSpec(
    "history_responses",
    {
        "response_id": "bigint",
        "lat": "double",
        "lon": "double",
        "start_epoch": "bigint",
        "end_epoch": "bigint",
        "request_url": "string",
        "status_code": "int",
        "payload_json": "string",
        "fetched_at": "timestamp",
    },
    key=("lat", "lon", "start_epoch", "end_epoch"),
)

RUN_REQUESTS = TableSpec(
    "run_requests",
    {
        "request_id": "bigint",
        "requested_at": "string",
        "source": "string",
        "history_hours": "int",
    },
    key=("request_id",),
)

PURGE_REQUESTS = TableSpec(
    "purge_requests",
    {
        "request_id": "bigint",
        "city_id": "bigint",
        "run_key": "bigint",
        "raw_response_id": "bigint",
        "requested_at": "timestamp",
    },
    key=("request_id",),
)

STORED_FOREIGN_KEYS = (
    ForeignKey(GEOCODING_CACHE, "city_id", CITIES),
    ForeignKey(RAW_RESPONSES, "city_id", CITIES),
    ForeignKey(RAW_RESPONSES, "run_key", ETL_RUNS),
    ForeignKey(GOLD, "city_id", CITIES),
    ForeignKey(GOLD, "run_key", ETL_RUNS),
    ForeignKey(GOLD, "raw_response_id", RAW_RESPONSES),
    ForeignKey(RUN_STATUS_EVENTS, "run_id", ETL_RUNS, "run_id"),
)

EXPORT_FOREIGN_KEYS = (
    ForeignKey(BATCH_ROWS, "city_id", CITIES),
    ForeignKey(BATCH_ROWS, "run_key", ETL_RUNS),
    ForeignKey(BATCH_ROWS, "raw_response_id", RAW_RESPONSES),
)
