"""Text cleaning, CSV parsing, and string keys for cities and locations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

from airlens.functions.numbers import round_binary

_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_QUOTED_FIELD_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"?'


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null for blank text."""
    return nullif(regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""), lit(""))


def split_csv_line(line_col: str) -> Column:
    """Split a CSV line into a variable-length array of cells.

    ``from_csv`` requires a fixed schema, but each city file has its own header.
    """
    cells = regexp_extract_all(
        concat(lit(","), line_col), lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"), 1
    )
    return when(col(line_col).contains('"'), transform(cells, _unquote)).otherwise(
        split(line_col, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a CSV record's first line ends inside a quoted cell. Only a leading quote makes a cell quoted."""
    content_pattern = '[^"]*+(?:""[^"]*+)*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:"{content_pattern}"|(?!"))[^,]*+,)*+"{content_pattern}\z'
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(
        regexp_extract(cell, rf"\A{_QUOTED_FIELD_PATTERN}", 1), lit('""'), lit('"')
    )
    return concat(unescaped, regexp_replace(cell, rf"\A{_QUOTED_FIELD_PATTERN}", ""))


def geocode_query() -> Column:
    """Build a city's geocoding query: ``city,state,cc``, or ``city,cc`` if it has no state."""
    return expr("concat_ws(',', city, nullif(state, ''), country_code)")


def geo_id() -> Column:
    """Build the location key ``{city},{cc}:{lat},{lon}``, with four decimals and spaces replaced by ``_``."""
    coordinates = round_binary("lat", 4), round_binary("lon", 4)
    return translate(
        format_string("%s,%s:%.4f,%.4f", "city", "country_code", *coordinates), " ", "_"
    )


def location_label() -> Column:
    """Build a location's display name, such as ``Lyon, FR``."""
    return expr("concat_ws(', ', city, country_code)")
