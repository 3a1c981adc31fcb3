"""Queries that run the corpus operators with standard parameters on the ``documents`` table of a data directory."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
)

from airtally.folders import ScratchFolder
from airtally.llm.batches import Columns, with_batch_columns
from airtally.llm.byte_bpe import decode_ids, encode_texts
from airtally.llm.documents import in_fold, read_table, text_or_empty
from airtally.llm.encoders import WordEncoder
from airtally.llm.jaccard import group_near_duplicates
from airtally.llm.language_model import score_documents
from airtally.llm.licenses import scan_licenses
from airtally.llm.mixing import weigh_documents
from airtally.llm.quality import evaluate_quality
from airtally.llm.repeats import find_repeats, with_kept_bytes
from airtally.llm.token_files import read_token_files, write_token_files
from airtally.llm.toxicity import fit_toxicity, score_toxicity

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a 50% token sample with a flatter source and language mix."""
    return weigh_documents(
        read_table(spark, data_dir).select("doc_id", "text", "source", "lang")
    ).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document."""
    scanned = scan_licenses(read_table(spark, data_dir))
    license_names = array_join(
        sort_array(array_distinct("license_matches.license")), ","
    ).alias("licenses")
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        size("license_matches").alias("n_matches"),
        license_names,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    docs = with_kept_bytes(
        find_repeats(read_table(spark, data_dir).select("doc_id", text_or_empty()))
    )
    n_bytes = octet_length("text").cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, token count and checksum."""
    output_dir = ScratchFolder(spark).path
    encoder = WordEncoder(get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    write_token_files(read_table(spark, data_dir), output_dir, encoder, END_ID)
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return group_near_duplicates(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distances from its language reference and quality filter result."""
    return evaluate_quality(
        read_table(spark, data_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds of the corpus."""
    return score_documents(read_table(spark, data_dir), held_out=in_fold(2, 7))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and of the decoded bytes."""
    ranks_path = get_tokenizer_path(RANK_FILE, tokenizer_dir)
    decoded = decode_ids(
        encode_texts(read_table(spark, data_dir), ranks_path), ranks_path
    )
    hashed = with_batch_columns(
        decoded, _digest_ids, "ids_sha256 string", col("token_ids")
    )
    return hashed.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar model trained on the labels of four of five id-based folds."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("toxic_clauses").alias("n_clauses"),
    )


def _digest_ids(batch: pa.RecordBatch) -> Columns:
    packed = (ids.values.to_numpy().astype("<u4") for ids in batch["token_ids"])
    return {"ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in packed]}
