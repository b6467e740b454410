"""Parse city list CSV files and compare them with the city table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from airlens.functions.text import clean_text, split_csv_line, has_unclosed_quote
from airlens.operators.joins import null_safe_join
from airlens.operators.series import Series
from airlens.schemas import CITY_KEY
from airlens.session import checkpoint


def with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_no`` (1-based per file) and ``ends_quoted`` (whether the line ends inside a quoted field).

    Each line preserves the incoming quote state, toggles it, or resets it to a fixed value. The state is
    therefore the parity of the toggles since the last reset, so no single task has to scan a whole file.
    """
    text = col("line_text")
    opens_quote = has_unclosed_quote(text)
    stays_open = has_unclosed_quote(concat(lit('"'), text))
    transitions = lines.withColumns(
        {
            "_flips": opens_quote.cast("int"),
            "_settles": (opens_quote == stays_open).cast("int"),
        }
    )

    def with_running_total(
        df: DataFrame, partition_by: list[str], name: str, value_expr: str
    ) -> DataFrame:
        return (
            Series.of(checkpoint(df), partition_by, ["line_no"])
            .running_total(name, expr(value_expr))
            .to_frame()
        )

    segments = with_running_total(transitions, ["file_name"], "_stretch", "_settles")
    toggle_counts = with_running_total(
        segments, ["file_name", "_stretch"], "_flipped", "_flips"
    )
    quote_states = toggle_counts.selectExpr(
        *lines.columns, "_flipped % 2 = 1 AS ends_quoted"
    )
    record_counts = with_running_total(
        quote_states, ["file_name"], "_ended", "int(NOT ends_quoted)"
    )
    return record_counts.selectExpr(
        *quote_states.columns, "_ended + int(ends_quoted) AS record_no"
    )


def find_misquoted_files(numbered_lines: DataFrame, max_lines: int) -> DataFrame:
    """Find files in the output of :func:`with_record_numbers` whose lines must not be merged into records.

    ``verdict`` is ``unclosed_quote`` if the file ends inside a quoted field, or else ``runaway_quote`` if a record
    exceeds ``max_lines``. Lines are only counted, so no task has to hold an oversized record in memory.
    """
    records = numbered_lines.groupBy("file_name", "record_no").agg(
        count("*").alias("lines"), bool_and("ends_quoted").alias("is_open")
    )
    verdict = when(bool_or("is_open"), "unclosed_quote").when(
        F.max("lines") > max_lines, "runaway_quote"
    )
    return (
        records.groupBy("file_name")
        .agg(verdict.alias("verdict"))
        .filter("verdict IS NOT NULL")
    )


def merge_multiline_records(numbered_lines: DataFrame) -> DataFrame:
    """Concatenate the lines from :func:`with_record_numbers` into one row per record."""
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    records = numbered_lines.groupBy("file_name", "record_no").agg(
        array_join(sorted_lines, "\n")
    )
    return records.toDF("file_name", "line_no", "line_text")


def read_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header from ``(file_name, line_no, line_text)`` rows and return its column positions.

    Line 1 is the header. A file is ``refused`` unless it has ``city`` and ``country_code`` columns; ``state``
    is optional. ``spans_lines`` is true if any quoted field continues past the end of a line.
    """
    headers = lines.groupBy("file_name").agg(
        expr("min(if(line_no = 1, line_text, NULL)) AS header"),
        bool_or(has_unclosed_quote(col("line_text"))).alias("spans_lines"),
    )
    positions = [
        f"int(nullif(array_position(names, '{name}'), 0)) AS {name}_at"
        for name in CITY_KEY
    ]
    parsed = headers.withColumn("names", split_csv_line("header")).selectExpr(
        "file_name", "spans_lines", *positions
    )
    return parsed.withColumn(
        "refused", expr("city_at IS NULL OR country_code_at IS NULL")
    )


def read_records(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse and clean the city, country code and state of each non-blank data line; null in a ``refused`` file."""
    data_lines = lines.filter(r"line_no > 1 AND line_text RLIKE r'(?U)\S'")
    data_lines = null_safe_join(
        data_lines, read_headers(lines) if headers is None else headers, ["file_name"]
    )
    parsed = data_lines.withColumn(
        "cells", when(~col("refused"), split_csv_line("line_text"))
    )
    values = [
        clean_text(try_element_at("cells", f"{name}_at")).alias(name)
        for name in CITY_KEY
    ]
    return parsed.select("file_name", "line_no", *values, "refused")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep the records that have both a city and a country code."""
    return records.filter("city IS NOT NULL AND country_code IS NOT NULL")


def deduplicate_cities(records: DataFrame) -> DataFrame:
    """Return the distinct valid cities. Comparison is null-safe and sensitive to case and Unicode form."""
    return filter_valid_records(records).select(*CITY_KEY).distinct()


def get_first_listings(records: DataFrame) -> DataFrame:
    """Return each distinct valid city with the file and line of its first occurrence (``listed``)."""
    return (
        filter_valid_records(records)
        .groupBy(*CITY_KEY)
        .agg(F.min(struct("file_name", "line_no")).alias("listed"))
    )


def find_new_cities(listed: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the listed cities missing from the city table. Inactive cities count as existing."""
    return null_safe_join(listed, cities.select(*CITY_KEY), CITY_KEY, "left_anti")


def active_cities(cities: DataFrame) -> DataFrame:
    """Return the active cities that pipeline runs process, with ``id`` aliased to ``city_id``."""
    return cities.filter("is_active").selectExpr("id AS city_id", *CITY_KEY)


def with_status(records: DataFrame) -> DataFrame:
    """Add each record's ``status``: ``valid``, ``invalid``, ``duplicate`` or ``bad_header``."""
    dedup_keys = ["file_name", *CITY_KEY]
    first_lines = records.groupBy(*dedup_keys).agg(F.min("line_no").alias("first_line"))
    status = """CASE WHEN refused THEN 'bad_header'
                     WHEN city IS NULL OR country_code IS NULL THEN 'invalid'
                     WHEN line_no > first_line THEN 'duplicate'
                     ELSE 'valid' END AS status"""
    return null_safe_join(records, first_lines, dedup_keys).selectExpr(
        "file_name", "line_no", *CITY_KEY, status
    )


def compute_seed_counts(
    headers: DataFrame, records: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count the rows inserted and skipped per file when seeding in file name order.

    Invalid lines count each time they occur; a city repeated within a file counts once.
    """
    listed = filter_valid_records(records).select("file_name", *CITY_KEY).distinct()
    first_listed = listed.groupBy(*CITY_KEY).agg(F.min("file_name").alias("file_name"))
    invalid = records.filter("NOT refused AND (city IS NULL OR country_code IS NULL)")
    report = headers
    for name, df in (
        ("listed", listed),
        ("new", find_new_cities(first_listed, cities)),
        ("invalid", invalid),
    ):
        report = report.join(
            df.groupBy("file_name").agg(count("*").alias(name)), "file_name", "left"
        )
    return report.fillna(0, ["listed", "new", "invalid"]).selectExpr(
        *[
            name
            for name in ("file_name", "refused", "verdict")
            if name in headers.columns
        ],
        "new AS inserted",
        "listed - new AS skipped_existing",
        "invalid AS skipped_invalid",
    )


def with_city_id(listed: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_id``: the lowest id matching on name, country and state, or null if there is no match."""
    return null_safe_join(
        listed,
        cities.groupBy(*CITY_KEY).agg(F.min("id").alias("city_id")),
        CITY_KEY,
        "left",
    )


def with_name_matches(listed: DataFrame, cities: DataFrame) -> DataFrame:
    """Match on city and country only, adding the match count (``name_matches``) and lowest id (``name_city_id``)."""
    join_keys = ["city", "country_code"]
    matches = cities.groupBy(*join_keys).agg(
        F.min("id").alias("name_city_id"), count("*").alias("name_matches")
    )
    return null_safe_join(listed, matches, join_keys, "left").fillna(
        0, ["name_matches"]
    )
