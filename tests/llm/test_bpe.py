import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airlens.llm import recipe
from airlens.llm.bpe import BytePairCodec, decode_tokens, encode_texts, merge_symbols
from airlens.llm.queries import document_tokens
from airlens.llm.word_splitting import WordSplitter, bytes_of
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import records, values

# Special tokens, contractions, whitespace variants, letters with special lowercasing rules, and combining marks.
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "Σ",
    "İ",
    "12",
    "the",
]
EDGE_CASE_FRAGMENTS += [
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{EN QUAD}",
    "\N{ZERO WIDTH SPACE}",
]
# An uppercase letter, another letter, a digit and a combining mark that exist only in recent Unicode versions.
EDGE_CASE_FRAGMENTS += map(chr, [0xA7CB, 0x10940, 0x11DE0, 0x1ABF])


def vocabulary(name: str = "word_bpe_49k.json") -> Path:
    return Path(recipe.get_tokenizer_path().removeprefix("file://")).with_name(name)


def test_merges_by_rank_then_left_to_right_and_skips_stale_pairs():
    ranks = {(1, 1): 0, (2, 3): 1, (1, 2): 2, (10, 10): 3}
    merged_ids = [10, 11, 12, 13]
    assert merge_symbols([1, 1, 1], ranks, merged_ids) == [10, 1]
    assert merge_symbols([1, 2, 3], ranks, merged_ids) == [1, 11]
    assert merge_symbols([1, 1, 1, 1, 1, 2], ranks, merged_ids) == [13, 12]
    assert merge_symbols([], ranks, merged_ids) == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_hf_tokenizers(name):
    codec = BytePairCodec(json.loads(vocabulary(name).read_text()))
    reference = Tokenizer.from_file(str(vocabulary(name)))

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        )
    )
    def assert_matches_reference(text):
        ids = codec.encode(pa.array([text]))
        assert ids[0].as_py() == reference.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == [
            reference.decode(ids[0].as_py(), skip_special_tokens=False)
        ]

    assert_matches_reference()


def test_normalization_and_splitting_match_hf_tokenizers_on_first_two_unicode_planes():
    splitter = WordSplitter(json.loads(vocabulary().read_text()))
    reference = Tokenizer.from_file(str(vocabulary()))
    for start in [*range(0, 0xD800, 8), *range(0xE000, 0x20000, 8)]:
        text = "a!".join(map(chr, range(start, start + 8)))
        pieces = reference.pre_tokenizer.pre_tokenize_str(
            reference.normalizer.normalize_str(text)
        )
        assert [word.encode() for word in splitter.split(text)] == [
            bytes_of(piece) for piece, _ in pieces
        ]


def test_byte_level_round_trip_is_lossless(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_prose(1, 200_000),
        "ab" * 100_000,
    ]
    tokenizer_path = str(vocabulary("byte_bpe_50k.json"))
    encoded_df = encode_texts(
        with_clashing_columns(documents(spark, texts), "token_ids", "decoded"),
        tokenizer_path,
    )
    rows = records(decode_tokens(encoded_df, tokenizer_path), "doc_id")
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert [row["n_tokens"] for row in rows] == [len(row["token_ids"]) for row in rows]


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -5, 10**6, 256],)], "token_ids array<int>"
    )
    assert values(decode_tokens(ids_df, str(vocabulary())), "decoded") == [
        "",
        "",
        "! !</w>",
    ]


def test_handles_empty_input(spark):
    assert encode_texts(documents(spark, []), str(vocabulary())).isEmpty()


def test_rejects_unsupported_tokenizer_options(spark, tmp_path):
    config = json.loads(vocabulary().read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        encode_texts(documents(spark, []), str(tmp_path / "random.json"))


def test_query_matches_hf_tokenizers(spark, corpus_dir, corpus):
    tokenizer = Tokenizer.from_file(str(vocabulary()))

    def build_expected_row(doc: dict) -> tuple:
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    actual = values(
        document_tokens(spark, corpus_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == sorted(map(build_expected_row, corpus.values()))
