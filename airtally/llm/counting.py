"""Distributed lookup of corpus-wide n-gram counts for each block of documents.

The full set of n-gram counts does not fit on one machine, and shuffling a row per n-gram would move several times the
corpus size. Instead, each block pre-aggregates its n-grams, sorts their 64-bit hashes, and sends each hash range as one
compressed request row to that range's *bucket*. The bucket sums the counts and responds to each block with just the
totals, in request order. Even the most frequent n-gram is thus sent only once per block. With very many blocks,
requests are first merged by tree aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from airtally.llm.arrays import (
    lengths_to_offsets,
    compress_ints,
    find_run_offsets,
    to_numpy,
    decompress_ints,
)
from airtally.llm.batches import Columns, prepare_arrow_schema, map_batches, to_batch
from airtally.llm.documents import text_or_empty
from airtally.llm.words import TokenizedTexts
from airtally.operators.unions import union_all
from airtally.session import shuffle_partitions

# Approximate number of keys a task holds in memory, and approximate limit on the requesters they come from.
KEYS_PER_BUCKET = 1 << 20
MAX_ASKERS = 1 << 16

_REQUEST_SCHEMA = "bucket long, asker long, gaps binary, counts binary"
_RESPONSE_SCHEMA = "bucket long, asker long, totals binary, n_seen long"


@dataclass(frozen=True)
class Block:
    """Document columns and word hashes. Document ``i`` has the words ``hashes[codes[bounds[i]:bounds[i + 1]]]``."""

    docs: pa.RecordBatch
    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, index: int = 0) -> Block:
        """Deserialize one row produced by ``build_word_blocks``."""
        docs = pa.RecordBatch.from_struct_array(rows["docs"][index].values)
        hashes = decompress_ints(rows["hashes"][index].as_py(), "<u8")
        codes = decompress_ints(rows["codes"][index].as_py(), "<i4")
        return cls(docs, hashes, codes, lengths_to_offsets(to_numpy(docs["n_words"])))


def build_word_blocks(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack documents into numbered blocks of a few megabytes, storing ASCII-lowercased words and ``columns``.

    Block assignment depends on how the input is read, so materialize the blocks before using them.
    """
    doc_schema = docs.select(
        *columns, lit(0).cast("long").alias("n_words")
    ).schema.simpleString()
    schema = f"docs array<{doc_schema}>, size long, hashes binary, codes binary"
    blocks = map_batches(docs.select(*columns, text_or_empty()), _to_block, schema)
    return blocks.withColumn("block", monotonically_increasing_id())


def compute_corpus_totals(
    blocks: DataFrame, tally: Callable[[Block], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Sum the counts from ``tally`` across all blocks and return them keyed by block, for ``map_with_totals``.

    ``tally`` returns a block's sorted distinct hashes, at most about one per word, and a non-negative count for each.
    The result's ``n_seen`` column sums to the number of distinct hashes with a positive total.
    """
    n_blocks, total_size = blocks.agg(count("*"), F.sum("size")).first()
    n_buckets = max(
        shuffle_partitions(blocks.sparkSession), (total_size or 0) // KEYS_PER_BUCKET
    )
    return _resolve_requests(
        map_batches(
            blocks,
            partial(_build_requests, tally=tally, n_buckets=n_buckets),
            _REQUEST_SCHEMA,
        ),
        n_blocks,
    )


def map_with_totals(
    blocks: DataFrame,
    totals: Sequence[DataFrame],
    func: Callable[[Block, list[np.ndarray]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and the corpus totals of its hashes, given as one array per entry of ``totals``."""
    arrow_schema = prepare_arrow_schema(blocks, schema)
    n_tallies = len(totals)

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("bucket")
        by_tally = (
            responses.filter(pc.field("tally") == tally)["totals"]
            for tally in range(n_tallies)
        )
        return pa.table(
            to_batch(
                func(
                    Block.read(block), [_concat_counts(packed) for packed in by_tally]
                ),
                arrow_schema,
            )
        )

    responses = union_all(
        df.drop("n_seen").withColumn("tally", lit(i)) for i, df in enumerate(totals)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(process_block, schema)
    )


def _to_block(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
    docs = batch.drop_columns("text").append_column(
        "n_words", pa.array(np.diff(words.bounds))
    )
    return {
        "docs": pa.ListArray.from_arrays([0, len(docs)], docs.to_struct_array()),
        "size": [len(words.codes) + len(docs)],
        "hashes": [compress_ints(words.hashes(), "<u8")],
        "codes": [compress_ints(words.codes, "<i4")],
    }


def _build_requests(
    blocks: pa.RecordBatch,
    tally: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    n_buckets: int,
) -> Columns:
    requests = {"bucket": [], "asker": [], "gaps": [], "counts": []}
    for index, block_id in enumerate(blocks["block"].to_pylist()):
        keys, counts = tally(Block.read(blocks, index))
        buckets = (keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        for start, stop in pairwise(find_run_offsets(buckets).tolist()):
            requests["bucket"].append(int(buckets[start]))
            requests["asker"].append(block_id)
            requests["gaps"].append(
                compress_ints(np.diff(keys[start:stop], prepend=np.uint64(0)), "<u8")
            )
            requests["counts"].append(compress_ints(counts[start:stop], "<i8"))
    return requests


def _resolve_requests(questions: DataFrame, n_requesters: int) -> DataFrame:
    if n_requesters <= MAX_ASKERS:
        return questions.groupBy("bucket").applyInArrow(
            lambda group: _resolve_bucket(group, None), _RESPONSE_SCHEMA
        )
    n_relays = -(-n_requesters // MAX_ASKERS)
    by_relay = questions.withColumn(
        "relay", pmod(xxhash64("asker"), lit(n_relays))
    ).groupBy("bucket", "relay")
    parent_responses = _resolve_requests(
        by_relay.applyInArrow(_merge_requests, _REQUEST_SCHEMA), n_relays
    )
    return by_relay.cogroup(parent_responses.groupBy("bucket", "asker")).applyInArrow(
        _resolve_bucket, _RESPONSE_SCHEMA
    )


def _resolve_bucket(questions: pa.Table, above: pa.Table | None) -> pa.Table:
    """Resolve a bucket's requests from their own sums, or from ``above``, the response to their merged request."""
    _, totals, key_indices = _sum_counts_by_key(questions)
    n_seen = np.zeros(len(questions), np.int64)
    if above is None:
        n_seen[0] = np.count_nonzero(totals)
    else:
        totals, n_seen[0] = _concat_counts(above["totals"]), above["n_seen"][0].as_py()
    packed = [compress_ints(totals[indices], "<i8") for indices in key_indices]
    return pa.table(
        {
            "bucket": questions["bucket"],
            "asker": questions["asker"],
            "totals": packed,
            "n_seen": n_seen,
        }
    )


def _merge_requests(questions: pa.Table) -> pa.Table:
    keys, totals, _ = _sum_counts_by_key(questions)
    deltas = compress_ints(np.diff(keys, prepend=np.uint64(0)), "<u8")
    counts = compress_ints(totals, "<i8")
    bucket = questions["bucket"][:1]
    relay = questions["relay"][:1]
    return pa.table(
        {"bucket": bucket, "asker": relay, "gaps": [deltas], "counts": [counts]}
    )


def _sum_counts_by_key(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into those keys."""
    request_keys = [
        np.cumsum(decompress_ints(deltas, "<u8"))
        for deltas in questions["gaps"].to_pylist()
    ]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, key_indices, _concat_counts(questions["counts"]))
    return (
        keys,
        totals,
        np.split(
            key_indices, np.cumsum([len(row_keys) for row_keys in request_keys])[:-1]
        ),
    )


def _concat_counts(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [
            np.empty(0, np.int64),
            *(decompress_ints(counts, "<i8") for counts in packed.to_pylist()),
        ]
    )
