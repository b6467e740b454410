import random

import duckdb
import pyarrow as pa
import pytest

from airlens.llm.queries import fingerprint_report
from airlens.llm.queries_sql import VERSION_SIMILARITY_SQL
from airlens.llm.versions import with_next_text
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


@pytest.mark.parametrize("ids", [[], [5], [-3, 0, 2**62]])
def test_with_next_text_uses_next_lower_doc_id_and_wraps_around(spark, ids):
    docs = documents(spark, [{"doc_id": doc_id, "text": str(doc_id)} for doc_id in ids])
    actual = values(with_next_text(docs), "doc_id", "next_text")
    assert actual == [(doc_id, str(ids[i - 1])) for i, doc_id in enumerate(ids)]


def test_fingerprint_similarity_matches_direct_paragraph_comparison(spark):
    rng = random.Random(0)
    lines = ["", " ", *(generate_prose(seed, 8) for seed in range(150))]

    def generate_texts() -> list[str]:
        return [
            "\n".join(rng.choices(lines[: 2 * size], k=size))
            for size in (0, 1, 2, 5, 20, 300)
        ]

    versions = pa.table(
        {
            "doc_id": range(6),
            "text": generate_texts(),
            "edited_text": generate_texts(),
            "next_text": generate_texts(),
        }
    )
    expected = pa.table(
        duckdb.from_arrow(versions).query("versions", VERSION_SIMILARITY_SQL)
    )
    report = fingerprint_report(
        with_clashing_columns(spark.createDataFrame(versions), "own", "to_next")
    )
    assert_no_python_udfs(report)
    assert_same_rows(report.select(expected.column_names), expected)
