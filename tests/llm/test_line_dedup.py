import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from airlens.llm import line_dedup
from airlens.llm.line_dedup import drop_duplicate_lines
from airlens.llm.line_index import build_line_index
from airlens.llm.perfect_hash import PerfectHash
from airlens.llm.queries import deduplicated_lines
from airlens.llm.queries_sql import DEDUPLICATED_LINES_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    remote_shared_folder,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, records, values

BOILERPLATE_LINE = "This notice is long enough to count as a line of boilerplate"
BOTH_STRATEGIES = pytest.mark.parametrize(
    "max_mapped_bytes", [2**30, -1], ids=["mapped", "routed"]
)


def reference_line_dedup(
    rows: list[dict], min_chars: int = 40, min_documents: int = 5
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    def get_rank(row: dict) -> tuple:
        return row["doc_id"] is not None, row["doc_id"] or 0

    postings = defaultdict(list)
    for row in rows:
        for key in {normalize(line) for line in (row["text"] or "").split("\n")}:
            postings[key].append(get_rank(row))
    max_ranks = {
        key: max(ids)
        for key, ids in postings.items()
        if len(key) >= min_chars and len(ids) >= min_documents
    }
    results = []
    for row in rows:
        lines = (row["text"] or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_ranks.get(normalize(line), get_rank(row)) == get_rank(row)
        ]
        results.append(
            (
                get_rank(row),
                row["doc_id"],
                "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return [result[1:] for result in sorted(results)]


@pytest.mark.parametrize("size", [0, 1, 2, 63, 5000])
def test_perfect_hash_assigns_unique_slots(size):
    high, low = np.random.default_rng(size).integers(0, 2**64, (2, size), np.uint64)
    high[: size // 2] = 7
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(size))
    assert perfect_hash.words.nbytes + perfect_hash.ranks.nbytes <= 64 + size * 0.7


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(DEDUPLICATED_LINES_SQL, corpus_dir)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(deduplicated_lines(spark, corpus_dir), expected)


@BOTH_STRATEGIES
def test_dedup_matches_reference_on_edge_case_rows(spark, max_mapped_bytes):
    rng = random.Random(1)
    pool = [f"{BOILERPLATE_LINE} {number}" for number in range(300)]
    pool += [
        "é" * 39,
        "É" * 40,
        "é" * 40,
        "\U0001f600" * 39,
        f"\xa0{BOILERPLATE_LINE}",
        f" \t{BOILERPLATE_LINE.upper()}\x0b\r",
        "",
    ] * 5
    texts = [
        "\n".join([BOILERPLATE_LINE, *rng.choices(pool, k=rng.randint(0, 9))])
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, "\n", "\n".join(rng.choices(pool, k=20_000))]
    rows = [{"doc_id": i - 50, "text": text} for i, text in enumerate(reversed(texts))]
    rows += [
        rows[-1],
        rows[40],
        {"doc_id": rows[-1]["doc_id"], "text": pool[3]},
        {"doc_id": None, "text": BOILERPLATE_LINE},
    ]
    rows += [{"doc_id": None, "text": "x" * 50}] * 5

    docs = with_clashing_columns(
        documents(spark, rows),
        "n_lines",
        "hashed",
        "document",
        "dropped_lines",
        "shard",
    )
    index = build_line_index(docs, lines_per_shard=100)
    with mock.patch.object(line_dedup, "PROBES_PER_TASK", 2000):
        deduped_df = drop_duplicate_lines(
            docs, index, max_mapped_bytes=max_mapped_bytes
        )
    actual = records(deduped_df, "doc_id", "text", "n_lines", "n_dropped")
    assert [
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in actual
    ] == reference_line_dedup(rows)
    assert all(
        actual[0][name] == name
        for name in ("hashed", "document", "dropped_lines", "shard", "a.b")
    )


@BOTH_STRATEGIES
@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_empty_index_drops_no_lines(spark, texts, max_mapped_bytes):
    docs = documents(spark, texts)
    deduped_df = drop_duplicate_lines(
        docs, build_line_index(docs), max_mapped_bytes=max_mapped_bytes
    )
    assert values(deduped_df, "text", "n_dropped") == [
        (text or "", 0) for text in texts
    ]


def test_counts_above_255_are_exact_and_unindexed_lines_are_kept(spark):
    index = build_line_index(documents(spark, [BOILERPLATE_LINE] * 300))
    text = "\n".join(
        [BOILERPLATE_LINE, *(f"{BOILERPLATE_LINE} {number}" for number in range(500))]
    )
    new_docs = documents(spark, [{"doc_id": 1000, "text": text}])
    assert [
        values(drop_duplicate_lines(new_docs, index, min_docs), "n_dropped")
        for min_docs in (300, 301)
    ] == [[1], [0]]


def test_probes_remote_index_without_shuffle(spark, tmp_path):
    docs = documents(
        spark,
        [f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE} {number}" for number in range(3000)],
    )
    with remote_shared_folder(spark, tmp_path):
        index = build_line_index(docs)
        deduped_df = drop_duplicate_lines(docs, index)
        assert (
            index.files.folder.startswith("viewfs:")
            and index.files.size < 7 * index.distinct_lines
        )
        assert "Exchange" not in physical_plan(
            deduped_df
        ) and "Join" not in physical_plan(deduped_df)
        assert values(deduped_df, "n_dropped") == [0] + [1] * 2999
