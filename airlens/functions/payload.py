"""Reading the provider's JSON bodies: ``{"list": [{"dt", "main": {"aqi"}, "components": {...}}]}``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    exists,
    expr,
    from_json,
    get,
    lit,
    ltrim,
    regexp_replace,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# The JSON parser rejects payloads with very long numbers, so those must stay quoted.
_SHORT_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,99}+)(?:\.\d{1,100}+)?(?:[eE][+-]?\d{1,3}+)?"


def item_schema(pollutants: Sequence[str], leaf_type: str = "double") -> str:
    """Return the DDL schema of one hourly item, limited to the given pollutants."""
    components = ", ".join(f"`{name}`: {leaf_type}" for name in pollutants)
    return f"struct<dt: {leaf_type}, main: struct<aqi: {leaf_type}>, components: struct<{components}>>"


def normalize_measure_values(payload_col: str, pollutants: Sequence[str]) -> Column:
    """Unquote numeric measure values in a payload and replace placeholders such as ``"n/a"`` with null.

    The result matches :func:`item_schema` and can be parsed in one typed pass. Each replacement swaps one complete,
    valid value for another, so it never changes whether the payload is valid JSON. Less common formats are left as is.
    """
    field_pattern = "|".join(["dt", "aqi", *pollutants])
    # Few colons are followed by a quote, so check that before the lookbehind on the field name.
    prefix_pattern = rf':(?= ?")(?<="(?:{field_pattern})":) ?"'
    # The trailing spaces separate the replacement from any malformed text after it.
    unquoted = regexp_replace(
        payload_col, rf'{prefix_pattern}({_SHORT_NUMBER_PATTERN})"', ":$1 "
    )
    normalized = regexp_replace(
        unquoted, rf'{prefix_pattern}[^"\\\d\x00-\x1f]*+"', ":null "
    )
    payload = col(payload_col)
    return when(payload.contains(':"') | payload.contains(' "'), normalized).otherwise(
        payload
    )


def parse_json_strict(payload_col: str, payload_schema: str) -> Column:
    """Parse a payload into ``struct<bodies: array<...>, ...>`` for validation by :func:`parsed_whole`.

    Spark stops at the end of the first JSON value and ignores trailing content. To detect it, the payload is
    wrapped in an array inside an envelope whose last field is only reached if the array is well formed.
    """
    envelope = expr(f"""concat('{{"bodies":[', {payload_col}, '],"closed":true}}')""")
    return from_json(
        envelope,
        f"bodies array<{payload_schema}>, closed boolean, unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def parsed_whole(parsed: Column) -> Column:
    """Return whether :func:`parse_json_strict` found exactly one JSON object and it matched the schema."""
    bodies = parsed["bodies"]
    is_single_object = (array_size(bodies) == 1) & get(bodies, 0).isNotNull()
    return (
        parsed["closed"].eqNullSafe(True)
        & parsed["unreadable"].isNull()
        & is_single_object
    )


def is_json_object(payload_col: str = "payload_json") -> Column:
    """Return whether the payload is a single complete, valid JSON object. Never null."""
    # The one-element array binds the parse to a variable, so that it runs once even inside a filter.
    return exists(array(parse_json_strict(payload_col, "struct<>")), parsed_whole)


def record_count(payload_col: str = "payload_json") -> Column:
    """Return the size of the payload's ``list`` array, or 0 if it has none."""
    return expr(f"coalesce(array_size({_raw_items_sql(payload_col)}), 0)")


def json_shape(payload_col: str = "payload_json") -> Column:
    """Mask the values in valid JSON, replacing numbers with 0 and strings with ``""``. Keys are preserved."""
    # Each match starts where the previous one ended and consumes whole strings, so none starts inside a string.
    strings_masked = regexp_replace(
        payload_col,
        rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}\s*+:)*+){_JSON_STRING_PATTERN}',
        '$1""',
    )
    numbers_masked = regexp_replace(
        strings_masked,
        rf'\G(?<kept>(?:[^"\d-]++|{_JSON_STRING_PATTERN})*+)[\d-][\d.eE+-]*+',
        "${kept}0",
    )
    return ltrim(numbers_masked, lit(" \t\r\n"))


def parse_items_lenient(payload_col: str, pollutants: Sequence[str]) -> Column:
    """Parse each payload item separately so that a malformed item does not affect the others.

    Quoted numbers are accepted; all other values of the wrong type become null.
    """

    def parse_number_sql(path: str) -> str:
        # A plain cast would also accept Java's number syntax, such as "1d" and "0x1p3".
        return f"CASE WHEN quoted.{path} NOT RLIKE '[dDfFxX]' THEN try_cast(quoted.{path} AS double) END"

    components = ", ".join(
        f"'{name}', {parse_number_sql(f'components.{name}')}" for name in pollutants
    )
    coerced_item_sql = f"""
        transform(array(from_json(item, '{item_schema(pollutants, "string")}')), quoted -> named_struct(
            'dt', {parse_number_sql("dt")},
            'main', named_struct('aqi', {parse_number_sql("main.aqi")}),
            'components', named_struct({components})))[0]"""
    typed_item_sql = f"from_json(item, '{item_schema(pollutants)}')"
    has_string_values = r"""item RLIKE r':\s*"'"""
    return expr(
        f"transform({_raw_items_sql(payload_col)}, item -> if({has_string_values}, {coerced_item_sql}, {typed_item_sql}))"
    )


def _raw_items_sql(payload_col: str) -> str:
    return f"from_json({payload_col}, 'list array<string>').list"
