import base64
import hashlib
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
    split_at_safe_boundaries,
)
from airtally.llm.queries import RANK_FILE, byte_pair_round_trip, get_tokenizer_path
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rank_file():
    return get_tokenizer_path(RANK_FILE)


@pytest.fixture(scope="module")
def codec(rank_file):
    return BytePairCodec(rank_file)


@pytest.fixture(scope="module")
def encode_whole(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=500)
@given(st.text("ast'l1 \n\t\x1c\x85 .,é漢、😀", max_size=40), st.integers(1, 6))
def test_chunked_encoding_matches_unchunked_encoding(
    codec, encode_whole, text, chunk_chars
):
    assert codec.encode(text, chunk_chars).tolist() == encode_whole(text)


def test_splits_long_texts_with_or_without_spaces():
    for text in (generate_text(1, 5000), "漢字、かな。" * 5000, "a,b;" * 5000):
        assert max(map(len, split_at_safe_boundaries(text, 1000))) < 1020


def test_encodes_long_whitespace_runs(codec, encode_whole):
    for text in ("a" + " \n\n" * 3000 + " b", "a" + "\n" * 9001 + "b", "\n" * 9000):
        assert codec.encode(text, 100).tolist() == encode_whole(text)
    long_text = "a" + " " * 1_500_000 + "b"
    assert codec.decode(codec.encode(long_text).tolist()) == long_text.encode()


def test_token_ids_match_tiktoken_and_round_trip(spark, rank_file, encode_whole):
    rows = [(0, generate_text("long", 40_000)), *make_edge_case_rows()]
    docs = with_conflicting_columns(table(spark, rows), "token_ids", "decoded", "ids")
    result = decode_ids(encode_texts(docs, rank_file), rank_file).collect()
    expected = [
        (doc_id, encode_whole(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.token_ids, bytes(row.decoded)) for row in result
    ) == to_sorted_tuples(expected)


def test_decoding_returns_raw_bytes_for_truncated_character(
    spark, rank_file, encode_whole
):
    tokens_df = spark.createDataFrame(
        [(encode_whole("😀")[:1],), (None,)], "token_ids array<int>"
    )
    assert [
        bytes(row.decoded) for row in decode_ids(tokens_df, rank_file).collect()
    ] == ["😀".encode()[:3], b""]


@pytest.mark.parametrize("rows", [[], [(1, "Hello world")]])
def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    digests = [
        hashlib.sha256(data).hexdigest()
        for data in (struct.pack("<2I", 15496, 995), b"Hello world")
    ]
    assert (
        byte_pair_round_trip(spark, str(tmp_path)).collect()
        == [(1, 2, *digests)][: len(rows)]
    )
