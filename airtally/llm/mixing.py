"""Document sampling that jointly meets target token proportions by source, language and topic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from airtally.folders import materialize
from airtally.llm.arrays import offsets_to_row_indices, to_numpy
from airtally.llm.batches import Columns, with_batch_columns
from airtally.llm.documents import temp_column_name, text_or_empty, written_steps
from airtally.llm.raking import DIMENSIONS, Mixture, rake
from airtally.llm.words import TokenizedTexts
from airtally.operators.joins import skew_join

N_TOPICS = 8
_CONTENT_WORD_BYTES = 6


def weigh_documents(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    topic: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, ``topic``, the calibrated sampling ``probability`` and a ``sampled`` flag to ``docs``.

    Text is tokenized on ASCII whitespace; a null text or one without tokens has probability 0. A null source, language
    or topic is treated as ``""``. If no ``topic`` column is provided, the vocabulary is hashed into ``N_TOPICS`` buckets
    and a document's topic is the bucket containing the most of its long words, with ties going to the lowest bucket.

    Sampling uses a hash of the seed, ID and text, so reruns and duplicate rows get the same result.
    """
    output_cols = ("n_tokens", "topic", "probability", "sampled")
    struct_col = temp_column_name()
    weighted = _compute_sampling_weights(docs, mixture, topic, seed).select(
        "row.*", struct(*output_cols).alias(struct_col)
    )
    return weighted.withColumns(
        {name: col(struct_col)[name] for name in output_cols}
    ).drop(struct_col)


def sample_documents(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    topic: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` that ``weigh_documents`` marks as sampled, unchanged."""
    return (
        _compute_sampling_weights(docs, mixture, topic, seed)
        .filter("sampled")
        .select("row.*")
    )


def _compute_sampling_weights(
    docs: DataFrame, mixture: Mixture, topic: Column | None, seed: int
) -> DataFrame:
    """Count tokens, then weight and sample rows. Reading texts twice is cheaper than persisting or shuffling them."""
    dimensions = {
        "source": col("source"),
        "lang": col("lang"),
        "given_topic": lit(topic),
    }
    dimension_cols = (
        coalesce(value.cast("string"), lit("")).alias(name)
        for name, value in dimensions.items()
    )
    rows = docs.select(struct("*").alias("row"), *dimension_cols)
    rows = with_batch_columns(
        rows, _profile_batch, "n_tokens long, topic string", text_or_empty("row.text")
    )
    if topic is not None:
        rows = rows.withColumn("topic", col("given_topic"))

    with written_steps(docs.sparkSession) as scratch:
        cells = (
            rows.groupBy(*DIMENSIONS)
            .agg(F.sum("n_tokens").alias("tokens"))
            .filter("tokens > 0")
        )
        probabilities = materialize(rake(scratch.keep(cells), mixture, scratch))

    probability = when(col("n_tokens") > 0, col("probability")).otherwise(0.0)
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "row.doc_id", "row.text"), 11) / 2**53
    )
    weighted = skew_join(rows, probabilities, DIMENSIONS, "left")
    return weighted.withColumns(
        {"probability": probability, "sampled": uniform_draw < probability}
    )


def _profile_batch(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
    buckets = (words.hashes() % np.uint64(N_TOPICS)).astype(np.int64)
    is_content_word = (
        to_numpy(pc.binary_length(words.vocabulary)) >= _CONTENT_WORD_BYTES
    )
    doc_topic_indices = (
        offsets_to_row_indices(words.bounds) * N_TOPICS + buckets[words.codes]
    )[is_content_word[words.codes]]
    topics = (
        np.bincount(doc_topic_indices, minlength=len(batch) * N_TOPICS)
        .reshape(-1, N_TOPICS)
        .argmax(axis=1)
    )
    return {"n_tokens": np.diff(words.bounds), "topic": pa.array(topics)}
