"""Detection of license texts and notices in documents using the Dice coefficient over word bigrams."""

from collections import Counter, OrderedDict, defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, struct, transform

from airtally.llm.arrays import (
    lengths_to_offsets,
    distinct,
    distinct_pairs,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    to_numpy,
)
from airtally.llm.batches import Columns, with_batch_columns
from airtally.llm.documents import valid_utf8_text
from airtally.llm.license_templates import TEMPLATES
from airtally.llm.words import TokenizedTexts

MIN_DICE = 0.8

_MATCH_SCHEMA = "license_matches array<struct<license: string, dice: double, first_word: long, n_words: long>>"


class Match(NamedTuple):
    """A span of normalized words that matches a license template."""

    license: str
    dice: float
    first_word: int
    n_words: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add ``license_matches``, in text order, and the best match's ``license`` and ``dice`` to ``docs``.

    ``templates`` contains (license name, text) pairs. Documents and templates are normalized to lowercase alphanumeric
    tokens. A span anywhere in a document matches if the Dice coefficient between its distinct bigrams and a template's
    is at least ``min_dice``. When matches overlap, the one with the highest count of shared minus differing bigrams is
    kept. The best match is the maximum by coefficient, then word count, then license name.

    Texts without a match, including null and empty ones, get an empty list and nulls. Rows are scanned independently.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    scanned = with_batch_columns(
        docs, _Scanner(templates, min_dice).scan, _MATCH_SCHEMA, valid_utf8_text()
    )
    best = array_max(
        transform(
            "license_matches",
            lambda match: struct(match.dice, match.n_words, match.license),
        )
    )
    return scanned.withColumns({"license": best["license"], "dice": best["dice"]})


def tokenize_license_text(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, normalizing 'licence' and keeping version numbers as one token."""

    def normalize(words: pa.Array) -> pa.Array:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words), r"(\d)\.(\d)", r"\1x\2"
        )
        return pc.replace_substring(
            pc.replace_substring_regex(normalized, r"[^\pL\pN]+", " "),
            "licenc",
            "licens",
        )

    return TokenizedTexts.of(texts).rewritten(normalize)


class _Scanner:
    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float) -> None:
        words = tokenize_license_text(
            pa.array([text for _, text in templates], pa.string())
        )
        tokens = words.vocabulary.take(words.codes).to_pylist()
        self.names = [name for name, _ in templates]
        self.min_dice = min_dice
        self.bigrams = [
            set(pairwise(tokens[start:stop])) for start, stop in pairwise(words.bounds)
        ]
        if not self.bigrams or not all(self.bigrams):
            raise ValueError("expected at least one template, and two words in each")
        self.holders = defaultdict(list)
        for template_id, bigrams in enumerate(self.bigrams):
            for bigram in bigrams:
                self.holders[bigram].append(template_id)
        self.vocabulary = words.vocabulary
        self.known_pairs = distinct(self._pair_codes(words))
        # To reach min_dice, the smaller set and the intersection must be at least this fraction of the larger set.
        self.min_ratio = min_dice / (2 - min_dice) - 1e-9
        # That ratio bounds how many distinct bigrams in a match can be absent from its template.
        self.max_foreign = int(max(map(len, self.bigrams)) * (1 / self.min_ratio - 1))

    def scan(self, batch: pa.RecordBatch) -> Columns:
        words = tokenize_license_text(batch["text"])
        matches = [[] for _ in range(len(batch))]
        vocabulary = to_numpy(words.vocabulary)
        for row, start, stop in self._passages(words):
            span_matches = self._matches(
                list(pairwise(vocabulary[words.codes[start:stop]]))
            )
            matches[row] += [
                match._replace(first_word=match.first_word + start - words.bounds[row])
                for match in span_matches
            ]
        return {"license_matches": matches}

    def _pair_codes(self, words: TokenizedTexts) -> np.ndarray:
        """Encode the bigram starting at each word as an integer, or -1 if either word is absent from the templates."""
        codes = to_numpy(
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1)
        ).astype(np.int64)[words.codes]
        next_codes = np.roll(codes, -1)
        next_codes[words.bounds[words.bounds > 0] - 1] = -1
        return np.where(
            (codes >= 0) & (next_codes >= 0),
            codes * len(self.vocabulary) + next_codes,
            -1,
        )

    def _passages(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Find candidate spans in each text with enough nearby template bigrams to match the smallest template."""
        bigram_codes = self._pair_codes(words)
        hits = np.flatnonzero(bigram_codes >= 0)
        hits = hits[np.isin(bigram_codes[hits], self.known_pairs)]
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        run_offsets = find_run_offsets(
            np.cumsum(self._splits(words, hits, rows)) + rows
        )
        has_min_hits = np.diff(run_offsets) >= self.min_ratio * min(
            map(len, self.bigrams)
        )
        first_hits = run_offsets[:-1][has_min_hits]
        last_hits = run_offsets[1:][has_min_hits] - 1
        return zip(
            rows[first_hits].tolist(),
            hits[first_hits].tolist(),
            (hits[last_hits] + 2).tolist(),
        )

    def _splits(
        self, words: TokenizedTexts, hits: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Flag hits that follow a gap no match can span. Each distinct word in a gap starts a non-template bigram."""
        gaps = np.diff(hits, prepend=0) - 1
        gaps[(gaps <= self.max_foreign) | (np.diff(rows, prepend=-1) > 0)] = 0
        hit_indices, _ = distinct_pairs(
            offsets_to_row_indices(lengths_to_offsets(gaps)),
            words.codes[concat_ranges(hits - gaps, gaps)],
        )
        return np.bincount(hit_indices, minlength=len(hits)) > self.max_foreign

    def _matches(self, passage: list[tuple[str, str]]) -> list[Match]:
        """Find all matches, rescanning unmatched spans because a discarded overlap may contain a shorter match."""
        matches, pending_spans = [], [(0, len(passage))]
        while pending_spans:
            start, stop = pending_spans.pop()
            span_matches = [
                match._replace(first_word=match.first_word + start)
                for match in self._best(passage[start:stop])
            ]
            if span_matches:
                starts = [
                    start,
                    *(match.first_word + match.n_words for match in span_matches),
                ]
                stops = [*(match.first_word - 1 for match in span_matches), stop]
                pending_spans += [
                    (gap_start, gap_stop)
                    for gap_start, gap_stop in zip(starts, stops)
                    if gap_start < gap_stop
                ]
                matches += span_matches
        return sorted(matches, key=lambda match: match.first_word)

    def _best(self, passage: list[tuple[str, str]]) -> list[Match]:
        shared_counts = Counter(
            template_id
            for bigram in self.holders.keys() & passage
            for template_id in self.holders[bigram]
        )
        candidates = []
        for template_id, count in shared_counts.items():
            if count >= self.min_ratio * len(self.bigrams[template_id]):
                candidates += self._windows(passage, template_id)

        covered = bytearray(len(passage) + 1)
        selected = []
        for _, match in sorted(
            candidates, key=lambda candidate: (-candidate[0], candidate[1])
        ):
            span = slice(match.first_word, match.first_word + match.n_words)
            if not any(covered[span]):
                covered[span] = b"\x01" * match.n_words
                selected.append(match)
        return sorted(selected, key=lambda match: match.first_word)

    def _windows(
        self, passage: list[tuple[str, str]], template_id: int
    ) -> Iterator[tuple[int, Match]]:
        """Yield the best match starting at each run of template bigrams, scored as shared minus differing bigrams."""
        bigrams = self.bigrams[template_id]
        max_bigrams = int(len(bigrams) / self.min_ratio)
        # Only a bigram's first occurrence in a span affects the coefficient, so repeats add no work and don't end it.
        next_positions = OrderedDict()
        for start in reversed(range(len(passage))):
            next_positions[passage[start]] = start
            next_positions.move_to_end(passage[start], last=False)
            if passage[start] not in bigrams or (
                start and passage[start - 1] in bigrams
            ):
                continue
            n_shared, best = 0, (0.0, 0, 0)
            for total, (bigram, position) in enumerate(
                islice(next_positions.items(), max_bigrams), len(bigrams) + 1
            ):
                if bigram in bigrams:
                    n_shared += 1
                    best = max(
                        best,
                        (
                            2 * n_shared / total,
                            3 * n_shared - total,
                            position - start + 1,
                        ),
                    )
            dice, score, length = best
            if dice >= self.min_dice:
                yield score, Match(self.names[template_id], dice, start, length + 1)
