"""Quality filters based on the Jensen-Shannon distance between a document's histograms and per-language references."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    percentile,
    row_number,
    sort_array,
    struct,
)

from airtally.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    distinct_pairs,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_numpy,
    hash_windows,
)
from airtally.llm.batches import Columns, map_batches, with_batch_columns
from airtally.llm.documents import valid_utf8_text, written_steps
from airtally.llm.words import TokenizedTexts

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "other_script",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "unprintable",
)

# Punctuation expected in prose, and the characters counted in ``n_symbols``.
_PROSE_PUNCTUATION = ".,;:?'\"¿…、。，"
_COUNTED_SYMBOLS = b"#*$%&|<>"
_FIRST_NON_LATIN = 0x370
_REPEAT_WINDOW = 8

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " kept boolean, reference_lang string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document. Distances range from 0 to 1.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its
    words are in repeated 8-grams. Histograms of short texts are mostly noise, so each distance threshold applies only
    to texts of a minimum length, and after correcting for the sampling bias at that text's length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.35
    max_word_distance: float = 0.35
    min_chars_for_classes: int = 80
    min_words_for_common: int = 20


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over ``CHARACTER_CLASSES`` and over its common words, with a last bin for other words.

    Words are lowercased and stripped of non-letters, so the empty string represents all tokens without a letter.
    """

    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_common: int = 32,
    min_documents: int = 5,
    max_languages: int = 1000,
) -> dict[str, LanguageReference]:
    """Fit a reference for each ``lang`` from all of its documents that pass the base checks.

    Character class shares are medians across documents, which makes them robust to outliers. Documents without a
    language are grouped under ``""``. Only the ``max_languages`` largest languages with at least ``min_documents``
    documents get a reference.
    """
    texts = docs.select(_language(docs), valid_utf8_text())
    with written_steps(docs.sparkSession) as scratch:
        partial_counts = map_batches(
            texts,
            partial(_count_language_stats, rules=rules),
            "lang string, word string, cell int, n long",
        )
        counts = scratch.keep(
            partial_counts.groupBy("lang", "word", "cell").agg(F.sum("n").alias("n"))
        )
        word_counts = counts.dropna(subset="word")
        rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
        top_words = word_counts.withColumn("place", rank).filter(
            col("place") <= n_common
        )
        languages = (
            _compute_median_shares(counts.dropna(subset="cell"))
            .filter(col("docs") >= min_documents)
            .join(
                top_words.groupBy("lang").agg(
                    collect_list(struct("word", "n")).alias("common")
                ),
                "lang",
            )
            .join(word_counts.groupBy("lang").agg(F.sum("n").alias("n_words")), "lang")
            .orderBy(desc("docs"), "lang")
            .take(max_languages)
        )
    return {
        row.lang: _build_reference(
            row.shares, {"": 0} | dict(sorted(row.common)), row.n_words
        )
        for row in languages
    }


def evaluate_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add text statistics, distances from the language reference and a ``kept`` flag to ``docs``.

    Words are split on ASCII whitespace. The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words``. ``base_failed`` flags texts rejected on
    these alone, including null and empty ones. Rows are evaluated independently, so duplicates get the same result.

    By default, references are fitted on ``docs``. A document whose ``lang`` has no reference is compared with the
    nearest one, and ``reference_lang`` records which was used. If there are no references, the distances are null and
    only the base checks apply.
    """
    references = fit_references(docs, rules) if references is None else references
    evaluate = partial(_evaluate_batch, references=dict(references), rules=rules)
    return with_batch_columns(
        docs, evaluate, _QUALITY_SCHEMA, _language(docs), valid_utf8_text()
    )


def drop_low_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    packed = docs.select(_language(docs), "text", struct("*").alias("row"))
    return evaluate_quality(packed, references, rules).filter("kept").select("row.*")


def jensen_shannon(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``counts`` and the ``expected`` distribution."""

    def entropy(values: np.ndarray) -> np.ndarray:
        return -(values * np.log2(np.where(values > 0, values, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
            1,
        )
    )


def _language(docs: DataFrame) -> Column:
    return coalesce(
        col("lang").cast("string") if "lang" in docs.columns else lit(""), lit("")
    ).alias("lang")


def _compute_median_shares(cell_counts: DataFrame) -> DataFrame:
    """Compute the document count (``docs``) and median character class ``shares`` per language."""
    share = floor(col("cell") / len(CHARACTER_CLASSES))
    class_index = col("cell") % len(CHARACTER_CLASSES)
    medians = cell_counts.groupBy("lang", class_index.alias("kind")).agg(
        percentile(share, 0.5, col("n")).alias("share"), F.sum("n").alias("docs")
    )
    sorted_medians = sort_array(collect_list(struct("kind", "share")))
    return medians.groupBy("lang").agg(
        sorted_medians["share"].alias("shares"), F.max("docs").alias("docs")
    )


def _build_reference(
    medians: list[float], common_counts: dict[str, int], n_words: int
) -> LanguageReference:
    word_counts = [*common_counts.values(), n_words - sum(common_counts.values())]
    class_shares = tuple(median / (sum(medians) or 1) for median in medians)
    return LanguageReference(
        class_shares,
        tuple(common_counts),
        tuple(count / n_words for count in word_counts),
    )


class _TextProfile:
    """Statistics for a batch of texts, used by both reference fitting and quality evaluation."""

    def __init__(self, texts: pa.Array, rules: QualityRules) -> None:
        self.words = TokenizedTexts.of(texts)
        self.rows = offsets_to_row_indices(self.words.bounds)
        self.n_words = np.diff(self.words.bounds)
        self.n_repeat_words = self._repeat_words()
        is_repetitive = (
            100 * self.n_repeat_words > rules.max_repeat_percent * self.n_words
        )
        self.failed = (self.n_words < rules.min_words) | is_repetitive
        self.classes = _count_character_classes(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.words.vocabulary), r"\PL+", ""
        ).dictionary_encode()
        self.bare_words, self.bare_codes = (
            normalized.dictionary,
            to_numpy(normalized.indices)[self.words.codes],
        )

    def word_counts(
        self, rows: np.ndarray, common_words: tuple[str, ...]
    ) -> np.ndarray:
        """Return a histogram for each of ``rows``, with one bin per common word and a last bin for all other words."""
        n_bins = len(common_words) + 1
        lengths = self.n_words[rows]
        bins = to_numpy(
            pc.index_in(self.bare_words, pa.array(common_words, pa.string())).fill_null(
                n_bins - 1
            )
        )
        flat_bins = (
            offsets_to_row_indices(lengths_to_offsets(lengths)) * n_bins
            + bins[self.bare_codes[concat_ranges(self.words.bounds[rows], lengths)]]
        )
        return np.bincount(flat_bins, minlength=len(rows) * n_bins).reshape(-1, n_bins)

    def _repeat_words(self) -> np.ndarray:
        words = self.words
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(self.n_words - _REPEAT_WINDOW + 1, 0)
        )
        salted_hashes = words.hashes()[words.codes] + self.rows.view(np.uint64)
        _, codes, counts = np.unique(
            hash_windows(salted_hashes, _REPEAT_WINDOW)[starts], False, True, True
        )
        repeated_starts = starts[counts[codes] > 1]
        is_covered = np.zeros(len(words.codes), bool)
        for offset in range(_REPEAT_WINDOW):
            is_covered[repeated_starts + offset] = True
        return row_sums(is_covered, words.bounds)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    present = np.flatnonzero(class_lookup)
    class_lookup[present] = [
        CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
        for code_point in present
    ]
    classes_by_text = np.split(
        class_lookup[code_points], np.cumsum(to_numpy(pc.utf8_length(texts)))[:-1]
    )
    return np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_CLASSES))
            for classes in classes_by_text
        ]
    )


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if category in ("Lu", "Lt"):
        return "upper"
    if category[0] in "LM":
        return "lower" if ord(character) < _FIRST_NON_LATIN else "other_script"
    if category[0] == "N":
        return "digit"
    if character in _PROSE_PUNCTUATION or category in ("Pd", "Ps", "Pe", "Pi", "Pf"):
        return "punctuation"
    return "unprintable" if category[0] == "C" or character == "\ufffd" else "symbol"


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        to_numpy(pc.binary_length(pc.ascii_trim_whitespace(lines.values))) > 0
    )
    rows = to_numpy(pc.list_parent_indices(lines))[is_non_blank]
    distinct_rows, _ = distinct_pairs(
        rows, to_numpy(lines.values.dictionary_encode().indices)[is_non_blank]
    )
    return np.bincount(rows, minlength=len(texts)) - np.bincount(
        distinct_rows, minlength=len(texts)
    )


def _count_language_stats(batch: pa.RecordBatch, rules: QualityRules) -> Columns:
    """Count word occurrences and documents per ``cell`` (a character class and its share in 1/10,000) by language."""
    profile = _TextProfile(batch["text"], rules)
    languages = batch["lang"].dictionary_encode()
    lang_prefix = to_numpy(languages.indices).astype(np.int64) << 32
    word_keys = lang_prefix[profile.rows] | profile.bare_codes
    word_keys, word_counts = np.unique(
        word_keys[~profile.failed[profile.rows]], return_counts=True
    )
    words = profile.bare_words.take(word_keys & 0xFFFFFFFF)
    shares = (
        profile.classes
        * 10_000
        // np.maximum(profile.classes.sum(axis=1, keepdims=True), 1)
    )
    cell_keys = lang_prefix[:, None] | shares * len(CHARACTER_CLASSES) + np.arange(
        len(CHARACTER_CLASSES)
    )
    cell_keys, cell_counts = np.unique(cell_keys[~profile.failed], return_counts=True)
    return {
        "lang": languages.dictionary.take(np.concatenate([word_keys, cell_keys]) >> 32),
        "word": pa.concat_arrays([words, pa.nulls(len(cell_keys), words.type)]),
        "cell": pa.concat_arrays(
            [pa.nulls(len(word_keys), pa.int64()), pa.array(cell_keys & 0xFFFFFFFF)]
        ),
        "n": np.concatenate([word_counts, cell_counts]),
    }


def _evaluate_batch(
    batch: pa.RecordBatch, references: dict[str, LanguageReference], rules: QualityRules
) -> Columns:
    texts = batch["text"]
    languages = to_numpy(batch["lang"])
    profile = _TextProfile(texts, rules)
    n_chars = profile.classes.sum(axis=1)
    is_unknown_lang = np.array([language not in references for language in languages])

    reference_lang = np.full(len(batch), None)
    is_outlier = np.zeros(len(batch), bool)
    best_class_dist = np.full(len(batch), np.inf)
    best_word_dist = np.full(len(batch), np.inf)
    for language, reference in sorted(references.items()):
        rows = np.flatnonzero(
            (is_unknown_lang | (languages == language)) & (profile.n_words > 0)
        )
        if not len(rows):
            continue
        class_dist = jensen_shannon(
            profile.classes[rows], np.array(reference.class_shares)
        )
        word_dist = jensen_shannon(
            profile.word_counts(rows, reference.common_words),
            np.array(reference.word_shares),
        )
        is_closer = (
            class_dist + word_dist < best_class_dist[rows] + best_word_dist[rows]
        )
        rows = rows[is_closer]
        class_dist = class_dist[is_closer]
        word_dist = word_dist[is_closer]
        reference_lang[rows], best_class_dist[rows], best_word_dist[rows] = (
            language,
            class_dist,
            word_dist,
        )

        chars = n_chars[rows]
        words = profile.n_words[rows]
        is_class_outlier = (
            _correct_sampling_bias(class_dist, chars, len(CHARACTER_CLASSES))
            > rules.max_class_distance
        )
        is_word_outlier = (
            _correct_sampling_bias(word_dist, words, len(reference.word_shares))
            > rules.max_word_distance
        )
        is_outlier[rows] = is_class_outlier & (chars >= rules.min_chars_for_classes)
        is_outlier[rows] |= is_word_outlier & (words >= rules.min_words_for_common)

    words, (word_bytes, word_offsets) = profile.words, flatten_bytes(
        profile.words.vocabulary
    )
    symbol_counts = row_sums(np.isin(word_bytes, list(_COUNTED_SYMBOLS)), word_offsets)
    return {
        "n_words": profile.n_words,
        "word_chars": row_sums(
            to_numpy(pc.utf8_length(words.vocabulary))[words.codes], words.bounds
        ),
        "n_symbols": row_sums(symbol_counts[words.codes], words.bounds),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": profile.n_repeat_words,
        "base_failed": profile.failed,
        "kept": ~profile.failed & ~is_outlier,
        "reference_lang": reference_lang,
        "class_distance": pa.array(best_class_dist, mask=np.isinf(best_class_dist)),
        "word_distance": pa.array(best_word_dist, mask=np.isinf(best_word_dist)),
    }


def _correct_sampling_bias(
    distance: np.ndarray, n_samples: np.ndarray, n_bins: int
) -> np.ndarray:
    """Correct a distance for the expected divergence of a same-sized sample drawn from the reference itself."""
    return np.sqrt(
        np.maximum(distance**2 - (n_bins - 1) / (8 * np.log(2) * n_samples), 0)
    )
