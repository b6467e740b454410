import hashlib
from itertools import batched

import pytest

from airlens.llm.butterfly import butterfly_exchange
from airlens.llm.manifest import MerkleLayout, build_manifest
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import records, values


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row: dict) -> str:
    fields = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[dict]]]:
    """Build a Merkle tree in memory and return its root and an inclusion proof for each input node."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for index, proof in enumerate(proofs):
            group_idx, pos = divmod(index // span, fanout)
            proof.append(
                {
                    "before": "".join(groups[group_idx][:pos]),
                    "after": "".join(groups[group_idx][pos + 1 :]),
                }
            )
        nodes, span = [digest(*group) for group in groups], span * fanout
    return nodes[0], proofs


def reference_manifest(rows: list[dict], fanout: int = 8) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        return row["doc_id"] is not None, row["doc_id"] or 0, leaf_hash(row)

    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted((row for row in rows if row["lang"] == lang), key=sort_key)
        for lang in langs
    ]
    trees = [
        reference_merkle_tree([leaf_hash(row) for row in group], fanout)
        for group in groups
    ]
    root, upper_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    entries = [
        dict(
            doc_id=row["doc_id"],
            leaf=leaf_hash(row),
            subroot=subroot,
            root=root,
            proof=proof + upper_proof,
            row=row,
        )
        for group, (subroot, proofs), upper_proof in zip(groups, trees, upper_proofs)
        for row, proof in zip(group, proofs)
    ]
    return sorted(entries, key=lambda entry: sort_key(entry["row"]))


def root_from_proof(node: str, proof: list[dict]) -> str:
    for step in proof:
        node = digest(step["before"], node, step["after"])
    return node


@pytest.mark.parametrize("fanout", [2, 8])
def test_butterfly_exchange_returns_root_and_proof_for_each_partition(spark, fanout):
    trees = {
        width: [digest(f"{width}/{i}") for i in range(width)]
        for width in (*range(1, 20), 64, 65, 73)
    }
    rows = [
        (width, width, i, node)
        for width, nodes in trees.items()
        for i, node in enumerate(nodes)
    ]
    partitions_df = spark.createDataFrame(
        rows, "tree long, width long, partition long, node string"
    )
    reference_trees = [reference_merkle_tree(nodes, fanout) for nodes in trees.values()]
    expected = [(root, proof) for root, proofs in reference_trees for proof in proofs]
    actual = records(
        butterfly_exchange(partitions_df, max(trees), fanout), "tree", "partition"
    )
    assert [(row["node"], row["proof"]) for row in actual] == expected


@pytest.mark.parametrize(
    "layout",
    [
        MerkleLayout(),
        MerkleLayout(local_levels=1),
        MerkleLayout(fanout=3, local_levels=0),
    ],
)
def test_proofs_match_reference_on_edge_case_rows(spark, layout):
    sizes = {
        "en": 513,
        None: 9,
        "": 1,
        "Z": 8,
        "é": 2,
        "～": 64,
        "\U0001f600": 65,
        "a": 1,
        "b": 1,
        "c": 7,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        {
            "doc_id": i * 37 % 1000 - 5,
            "lang": lang,
            "text": EDGE_CASE_TEXTS[i % 8],
            "n_chars": i % 3 or None,
        }
        for i, lang in enumerate(langs)
    ]
    rows[-4:] = [
        rows[-5],
        {**rows[-5], "text": "long " * 200_000},
        {"doc_id": None, "lang": "c"},
        rows[-1],
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "leaf", "key", "tree", "position"
    )
    entries = reference_manifest(records(docs), layout.fanout)
    expected = [
        {name: value for name, value in entry.items() if name != "row"}
        for entry in entries
    ]
    manifest = build_manifest(docs, layout)
    assert sorted(map(repr, records(manifest.proofs()))) == sorted(map(repr, expected))
    assert manifest.root == expected[0]["root"]


def test_verification_detects_changed_missing_and_added_rows(spark):
    rows = [{"doc_id": i // 2 if i < 2 else i, "text": f"text {i}"} for i in range(12)]
    docs = documents(spark, rows, lang="en")
    received = [
        *rows[:9],
        {"doc_id": 9, "text": "changed"},
        {**rows[10], "source": ""},
        rows[3],
        {"doc_id": 99},
    ]
    received = with_clashing_columns(
        documents(spark, received, lang="en"), "leaf", "found"
    )
    manifest = build_manifest(docs, MerkleLayout(fanout=2, local_levels=1))

    results = records(manifest.verify(received), "doc_id")
    assert [row["verified"] for row in results] == [True] * 9 + [False] * 3
    changed_row = next(row for row in records(received) if row["doc_id"] == 9)
    assert results[9]["folded_root"] == root_from_proof(
        leaf_hash(changed_row), results[9]["proof"]
    )
    assert results[11]["folded_root"] is None
    assert values(manifest.unlisted(received), "doc_id") == [3, 9, 10, 99]


def test_single_leaf_is_root(spark):
    docs = documents(spark, ["alone"])
    (row,) = records(build_manifest(docs).verify(docs))
    assert (
        row["leaf"] == row["subroot"] == row["root"] == row["folded_root"]
        and row["proof"] == []
    )


def test_empty_input_has_no_root(spark):
    docs = documents(spark, [])
    manifest = build_manifest(docs)
    assert manifest.root is None and not records(manifest.verify(docs))
