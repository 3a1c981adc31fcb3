"""Prepare training tokens from raw documents: filter, deduplicate documents and passages, mix sources and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input data directory.
To run as a resumable job: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.folders import Folder, ManagedFolder, ScratchFolder, scratch_scope
from airtally.llm.byte_bpe import decode_ids, encode_texts
from airtally.llm.documents import read_table, valid_utf8_text
from airtally.llm.jaccard import drop_near_duplicates
from airtally.llm.mixing import sample_documents
from airtally.llm.quality import drop_low_quality
from airtally.llm.queries import RANK_FILE, get_tokenizer_path
from airtally.llm.repeats import remove_repeats
from airtally.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive, or atypical for their language."""
    return drop_low_quality(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 200 bytes or more that occur more than once."""
    return remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half the tokens, weighting sources, languages and topics by the square root of their size."""
    return sample_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with ``token_ids`` and flag whether they decode back to the text."""
    rank_file = get_tokenizer_path(RANK_FILE)
    decoded_df = decode_ids(encode_texts(docs, rank_file), rank_file)
    return decoded_df.withColumn(
        "round_trips", col("decoded") == valid_utf8_text().cast("binary")
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to shared scratch storage; only the last is retained."""
    docs = read_table(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        output = ScratchFolder(spark)
        with scratch_scope(spark):
            docs = output.keep(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.remove()
        previous_output = output
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage to ``<output>/<stage>.parquet`` and return all results by stage name.

    A checkpoint is published only once fully written, and stages that already have one are skipped. An interrupted
    job therefore resumes where it stopped, and different input requires a different ``output``.
    """
    output_dir = Folder(spark, output)
    docs = read_table(spark, data_dir)
    results = {}
    for name, stage in STAGES:
        checkpoint_dir = output_dir / f"{name}.parquet"
        if not checkpoint_dir.exists():
            staging_dir = ManagedFolder(output_dir, "_draft")
            try:
                with scratch_scope(spark):
                    stage(spark, docs, data_dir).write.parquet(staging_dir.path)
                staging_dir.move_to(checkpoint_dir)
            finally:
                staging_dir.remove()
        docs = results[name] = read_table(spark, output, name)
    return results


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many documents each stage kept."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the stages' results")
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    for name, stage_df in run_with_checkpoints(spark, args.tables, args.output).items():
        print(f"{name}: {stage_df.count():,} documents")


if __name__ == "__main__":
    main()
