"""Parse stored JSON responses into typed hourly items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode_outer, when

from airlens.functions.numbers import null_if_not_finite
from airlens.functions.payload import (
    is_json_object,
    item_schema,
    parse_items_lenient,
    parse_json_strict,
    parsed_whole,
    normalize_measure_values,
)
from airlens.functions.times import from_epoch
from airlens.schemas import POLLUTANTS

REJECT_COLUMNS = ("raw_response_id", "position", "geo_id", "reason")


def read_items(
    responses: DataFrame, pollutants: Sequence[str] = POLLUTANTS, with_dt: bool = False
) -> DataFrame:
    """Explode ``payload_json`` into one row per item, with ``position``, ``ts``, ``aqi`` and the pollutants.

    Invalid items are kept. ``reason`` is null for a valid item and ``bad_dt`` for one without a valid
    timestamp; a payload that is not a single JSON object yields one ``broken_json`` row at position -1.
    ``with_dt`` adds ``dt`` in whole seconds, even when it is out of range for a timestamp.

    Each payload is parsed once, even if it has quoted numbers, placeholders or extra text fields. Only payloads that
    still do not match the schema, such as those with a non-object item, fall back to slower per-item parsing.
    """
    passthrough_columns = [name for name in responses.columns if name != "payload_json"]
    parsed = parse_json_strict(
        "_plain", f"struct<list: array<{item_schema(pollutants)}>>"
    )
    matches_schema = parsed_whole(col("_typed"))
    items = when(matches_schema, expr("get(_typed.bodies, 0).list")).when(
        col("_is_object"), parse_items_lenient("payload_json", pollutants)
    )
    exploded = (
        responses.withColumn(
            "_plain", normalize_measure_values("payload_json", pollutants)
        )
        .withColumn("_typed", parsed)
        .withColumn("_is_object", matches_schema | is_json_object())
        .select(*passthrough_columns, "_is_object", items.alias("_items"))
        .select(
            *passthrough_columns,
            "_is_object",
            posexplode_outer("_items").alias("_position", "_item"),
        )
        .filter("_position IS NOT NULL OR NOT _is_object")
    )
    typed_items = exploded.select(
        *passthrough_columns,
        "_is_object",
        expr("coalesce(_position, -1) AS position"),
        from_epoch("_item.dt").alias("ts"),
        *(
            [
                (
                    null_if_not_finite("_item.dt") - null_if_not_finite("_item.dt") % 1
                ).alias("dt")
            ]
            if with_dt
            else []
        ),
        expr("try_cast(_item.main.aqi AS int) AS aqi"),
        *[
            null_if_not_finite(f"_item.components.{name}").alias(name)
            for name in pollutants
        ],
    )
    reject_reason = expr(
        "CASE WHEN NOT _is_object THEN 'broken_json' WHEN ts IS NULL THEN 'bad_dt' END"
    )
    return typed_items.withColumn("reason", reject_reason).drop("_is_object")


def filter_valid_items(items: DataFrame) -> DataFrame:
    """Return the rows from :func:`read_items` that can be loaded as observations."""
    return items.filter("reason IS NULL").drop("reason")


def filter_rejected_items(items: DataFrame) -> DataFrame:
    """Return the rejected rows from :func:`read_items`, with the columns needed to trace them to their source."""
    return items.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)
