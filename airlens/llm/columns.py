"""Column and DataFrame helpers that the corpus operators share. All of them stay inside the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType

from airlens.session import written_out

WORD = r"[^\x20\x09-\x0D]+"
# The most document ids that are broadcast: a hash table of some 40 MB.
BROADCAST_IDS = 1_000_000


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """The words of a text; none for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def non_blank_lines(text: Column | str) -> Column:
    """The lines of a text that hold a word; none for null."""
    return F.filter(split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD))


def count_characters(text: Column | str, character_class: str) -> Column:
    return regexp_count(null_to_empty(text), lit(character_class))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body and its lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """A nested literal of any size, handed to the JVM in one piece and parsed once by the optimizer.

    A projection of rows that were made in the application runs before that; there, use :func:`with_fields`.
    """
    return from_json(lit(json.dumps(value)), data_type)


def collect_dense_list(entries: DataFrame, length: int) -> list:
    """Rows of a place below ``length`` and its number, as a list in the application. Other places hold zero."""
    numbers = [0] * length
    for place, number in zip(*entries.agg(*map(collect_list, entries.columns)).first()):
        numbers[place] = number
    return numbers


def unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a costly struct as columns, replacing any of the same names.

    The struct passes through a generator, so that a later filter on a field does not compute it again.
    """
    name = unique_column_name(rows, "fields")
    packed = rows.withColumn(name, explode(array(struct)))
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def filter_by_doc_ids(
    docs: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """The documents whose ``doc_id`` is among ``ids``, or with ``left_anti`` the others.

    Up to ``BROADCAST_IDS`` ids are broadcast, which leaves the texts where they are. More are joined by a shuffle.
    """
    listed = written_out(ids.select("doc_id").distinct())
    if listed.count() <= BROADCAST_IDS:
        listed = broadcast(listed)
    return docs.join(listed, docs["doc_id"] == listed["doc_id"], how)


def uniform(*seeds: Column | str) -> Column:
    """A draw from [0, 1) that depends only on its arguments, so that a repeated task draws the same."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)
