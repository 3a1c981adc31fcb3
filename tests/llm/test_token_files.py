import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm.addressable import TokenFile, encode_file
from airtally.llm.encoders import TextEncoder, WordEncoder
from airtally.llm.queries import (
    WORD_TOKENIZER,
    token_file_round_trip,
    get_tokenizer_path,
)
from airtally.llm.token_files import TokenCorpus, read_token_files, write_token_files
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aSΣİÉ's1~ \n\x0b\x1c\x85\u00a0\u0301.,漢😀",
    " Word",
    " It'S. ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(get_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encode_whole():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "n_tokens, n_ids", [(0, 1), (1, 1), (513, 256), (1024, 257), (200_000, 100_000)]
)
def test_random_access_reads_few_bytes_per_token(n_tokens, n_ids):
    ids = np.random.default_rng(9).permutation(n_tokens) % n_ids
    data = b"".join(encode_file(np.ma.array([7]), np.array([0, n_tokens]), ids))
    read_sizes = []
    token_file = TokenFile(
        lambda size, offset: read_sizes.append(size) or data[offset : offset + size]
    )
    assert token_file.ids().tolist() == ids.tolist()
    for position in range(n_tokens - 1, -1, -1 - n_tokens // 2000):
        read_sizes.clear()
        assert token_file[position] == ids[position] and sum(read_sizes) < 250
    with pytest.raises(IndexError):
        token_file[n_tokens]


def test_skewed_ids_compress_to_under_two_bytes_each():
    ids = 49_000 - np.random.default_rng(9).zipf(1.2, 500_000) % 49_000
    assert sum(
        map(len, encode_file(np.ma.array([7]), np.array([0, len(ids)]), ids))
    ) < 1.8 * len(ids)


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_per_word_encoding_matches_full_text_encoding(encoder, encode_whole, text):
    assert encoder.encode(pa.array([text]))[0].tolist() == encode_whole(text)


def test_token_files_contain_all_docs_in_order(spark, tmp_path, encode_whole):
    rows = [(i, generate_text(i, i % 50)) for i in range(200)] + [
        (200, generate_text("long", 30_000)),
        *make_edge_case_rows(),
    ]
    random.Random(10).shuffle(rows)
    output_dir = str(tmp_path / "tokens")
    docs = with_conflicting_columns(table(spark, rows), "start", "part", "file")
    write_token_files(
        docs,
        output_dir,
        TextEncoder(get_tokenizer_path(WORD_TOKENIZER)),
        end_id=2,
        file_tokens=1000,
    )

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [(doc_id, [*encode_whole(text), 2]) for doc_id, text in rows]
    assert to_sorted_tuples(
        (row.doc_id, row.token_ids) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.token_ids) for row in actual[:-1]),
    ]

    corpus = TokenCorpus(output_dir)
    ids = [token for row in actual for token in row.token_ids]
    positions = [0, len(ids) - 1, *random.Random(11).sample(range(len(ids)), 500)]
    assert len(corpus) == len(ids) and corpus.take(positions).tolist() == [
        ids[position] for position in positions
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            docs, output_dir, TextEncoder(get_tokenizer_path(WORD_TOKENIZER)), end_id=2
        )


@pytest.mark.parametrize("rows", [[], [(2, "Hello world"), (1, None)]])
def test_round_trip_query_reports_offsets_and_checksums(
    spark, tmp_path, encode_whole, rows
):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    checksums = zlib.crc32(struct.pack("<I", 2)), zlib.crc32(
        struct.pack("<3I", *encode_whole("Hello world"), 2)
    )
    expected = [(1, 0, 1, checksums[0]), (2, 1, 3, checksums[1])][: len(rows)]
    assert sorted(token_file_round_trip(spark, str(tmp_path)).collect()) == expected
