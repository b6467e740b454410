import pytest
from pyspark.sql.functions import col, lit, struct

from airlens.llm.columns import with_struct_fields
from airlens.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_sketches,
    sketch,
    subtract_fingerprints,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    split_words,
    with_clashing_columns,
)
from tests.support import records


def lines(start: int, end: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, end))


def paragraphs(text: str | None) -> set[str]:
    return {line for line in (text or "").split("\n") if split_words(line)}


def test_peeling_recovers_exact_paragraph_diff(spark):
    pairs = [
        (lines(0, 20_000), lines(3, 20_002)),
        (lines(0, 2000), lines(1000, 3500)),
        ("a\n\nb\na", "b\na\n \n"),
        *((lines(0, size), lines(size // 2, size + 2)) for size in range(60)),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    ]
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(indexed_pairs, "place int, old string, new string")
    sketch_df = with_struct_fields(
        pairs_df, struct(*(sketch(col(name)).alias(name) for name in ("old", "new")))
    )
    diff_df = with_struct_fields(sketch_df, compare_sketches(col("old"), col("new")))
    assert_no_python_udfs(diff_df)
    rows = records(diff_df, "place")
    for row, (old, new) in zip(rows, pairs, strict=True):
        before = set(row["old"]["paragraphs"])
        after = set(row["new"]["paragraphs"])
        assert (row["removed"], row["added"]) == (
            sorted(before - after),
            sorted(after - before),
        )
        intersection = paragraphs(old) & paragraphs(new)
        union = paragraphs(old) | paragraphs(new)
        assert row["likeness"] == pytest.approx(
            len(intersection) / len(union) if union else 1
        )
    assert rows[0]["width"] == DEFAULT_WIDTH < 500 < rows[1]["width"]
    assert rows[0]["old"]["fingerprint"].count(";") == 3 * DEFAULT_WIDTH


def test_recovers_small_diffs_from_fingerprints_alone(spark):
    texts = [lines(0, 99), lines(0, 100), lines(0, 100), lines(50, 300)]
    docs = with_clashing_columns(documents(spark, texts), "paragraphs")
    base, similar, duplicate, dissimilar = (
        row["fingerprint"] for row in records(with_fingerprints(docs), "doc_id")
    )
    assert similar == duplicate != base
    pairs = list(enumerate([similar, dissimilar, None, "4"]))
    similarity = subtract_fingerprints(lit(base), col("other"))["likeness"].alias(
        "likeness"
    )
    rows = records(
        spark.createDataFrame(pairs, "place int, other string").select(
            "place", similarity
        ),
        "place",
    )
    assert [row["likeness"] for row in rows] == [0.99, None, None, None]


def test_edit_in_long_line_changes_only_one_chunk(spark):
    line = " ".join(f"This is sentence number {number}." for number in range(100, 200))
    texts = [line, line.replace("150", "one"), "no sentence end " * 100_000]
    rows = records(with_fingerprints(documents(spark, texts)), "doc_id")
    old, new, unpunctuated = (set(row["paragraphs"]) for row in rows)
    assert len(old) > 10 and (len(old - new), len(new - old), len(unpunctuated)) == (
        1,
        1,
        1,
    )


def test_handles_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).isEmpty()
