"""Write a tokenized corpus to directly addressable code (DAC) files and read it back.

A corpus folder contains the token files and a Parquet ``manifest`` table with each ``file``, its ``start`` offset in
the corpus and its ``n_tokens``. Each task attempt writes to unique file names, and Spark commits only the manifest rows
of the successful attempt, so a lost executor leaves at worst an orphaned file.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from airtally.folders import Folder
from airtally.llm.addressable import TokenFile, encode_file
from airtally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_size,
    to_numpy,
)
from airtally.llm.batches import (
    BATCH_BYTES,
    prepare_arrow_schema,
    split_batch,
    broadcast_with_code,
    to_batch,
)
from airtally.llm.documents import valid_utf8_text, written_steps
from airtally.llm.encoders import TextEncoder
from airtally.session import shuffle_partitions

FILE_TOKENS = 1 << 22

_FILE_SCHEMA = "file string, n_tokens long"
_MANIFEST_SCHEMA = "file string, start long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize documents and write them to a new folder, in files of about ``file_tokens`` tokens.

    Each text is encoded in full and followed by ``end_id``. Documents are sorted by ascending ``doc_id``, nulls last.
    Rows with duplicate ids are all written, ordered by text hash. A null or empty text produces only ``end_id``, and
    other columns are ignored. ``folder`` must be accessible to both Spark and Arrow from every executor.
    """
    spark = docs.sparkSession
    if (Folder(spark, folder) / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_docs = docs.select(col("doc_id").cast("long"), "text").repartitionByRange(
        *sort_keys
    )
    sorted_docs = sorted_docs.sortWithinPartitions(*sort_keys).select(
        "doc_id", valid_utf8_text()
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        encoder=broadcast_with_code(spark, encoder),
        end_id=end_id,
        file_tokens=file_tokens,
        schema=prepare_arrow_schema(sorted_docs, _FILE_SCHEMA),
    )
    with written_steps(spark) as scratch:
        order_columns = {
            "part": spark_partition_id(),
            "place": monotonically_increasing_id(),
        }
        files = scratch.keep(
            sorted_docs.mapInArrow(write_partition, _FILE_SCHEMA).withColumns(
                order_columns
            )
        )
        partitions = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        partitions = partitions.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("base"),
        )
        end_offset = col("base") + F.sum("n_tokens").over(
            Window.partitionBy("part").orderBy("place")
        )
        manifest = files.join(partitions, "part").select(
            "file", (end_offset - col("n_tokens")).alias("start"), "n_tokens"
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``token_ids`` and ``start`` (its token offset in the corpus).

    ``token_ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``packed`` is set.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    output_ddl = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    schema = prepare_arrow_schema(manifest, output_ddl)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_token_file(folder, entry["file"]) as file:
                doc_ids, offsets, ids = file.doc_ids(), file.bounds(), file.ids()
            doc_tokens = (
                to_binary_array(ids, offsets * ids.itemsize)
                if packed
                else pa.LargeListArray.from_arrays(offsets, ids)
            )
            docs = to_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "token_ids": doc_tokens,
                },
                schema,
            )
            yield from (
                docs[row_slice]
                for row_slice in slice_by_size(
                    np.diff(offsets) * ids.itemsize, BATCH_BYTES
                )
            )

    return manifest.repartition(shuffle_partitions(spark), "file").mapInArrow(
        read_partition, output_ddl
    )


class TokenCorpus:
    """Random-access reader for a corpus's token ids, for use in training loops. Does not require Spark."""

    def __init__(self, folder: str) -> None:
        file_system, path = _resolve(folder)
        manifest = pq.read_table(f"{path}/manifest", filesystem=file_system).sort_by(
            "start"
        )
        self._folder = folder
        self._files = manifest["file"].to_pylist()
        self._bounds = lengths_to_offsets(manifest["n_tokens"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def take(self, positions: Iterable[int]) -> np.ndarray:
        """Return the token ids at ``positions``, opening each required file once and reading a few bytes per id."""
        positions = np.fromiter(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"positions must lie in [0, {len(self)})")
        ids = np.empty(len(positions), np.uint32)
        file_indices = np.searchsorted(self._bounds, positions, "right") - 1
        for index in np.unique(file_indices):
            with _open_token_file(self._folder, self._files[index]) as file:
                local_positions = positions[file_indices == index] - self._bounds[index]
                ids[file_indices == index] = [
                    file[position] for position in local_positions.tolist()
                ]
        return ids


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    encoder: Broadcast,
    end_id: int,
    file_tokens: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    buffer: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        doc_ids, lengths, ids = zip(*buffer)
        buffer.clear()
        doc_ids = pa.concat_arrays(doc_ids)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        ids = np.concatenate(ids)
        doc_ids = np.ma.masked_array(
            to_numpy(doc_ids.fill_null(0)), to_numpy(doc_ids.is_null())
        )
        (file_system, path), name = _resolve(folder), f"{uuid4().hex}.dac"
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{name}") as stream:
            stream.writelines(encode_file(doc_ids, offsets, ids))
        return to_batch({"file": [name], "n_tokens": [len(ids)]}, schema)

    for docs in (chunk for batch in batches for chunk in split_batch(batch)):
        ids, offsets = encoder.value.encode(docs["text"])
        buffer.append(
            (
                pa.concat_arrays([docs["doc_id"]]),
                np.diff(offsets) + 1,
                np.insert(ids, offsets[1:], end_id),
            )
        )
        if sum(len(ids) for _, _, ids in buffer) >= file_tokens:
            yield flush()
    if buffer:
        yield flush()


@contextmanager
def _open_token_file(folder: str, name: str) -> Iterator[TokenFile]:
    file_system, path = _resolve(folder)
    with file_system.open_input_file(f"{path}/{name}") as file:
        yield TokenFile(file.read_at)


def _resolve(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for ``folder``, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    if ":/" not in folder:
        return LocalFileSystem(), folder
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
