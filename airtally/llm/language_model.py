"""Document scoring with an n-gram model of the corpus, compiled to a weighted backoff automaton.

All training n-grams are counted without pruning, so the model grows with the corpus and is never collected on one node.
Each block of documents looks up the counts of its own n-grams, builds the states and arcs reachable from its texts, and
traverses them once.

Smoothing uses hierarchical Dirichlet priors (MacKay and Peto, 1995), where ``h'`` is ``h`` without its first token::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (c(hw) + strength * P(w | h')) / (c(h) + strength)

Each observed history is a state and each observed n-gram is an arc. The failure arc from ``h`` to ``h'`` has weight
``strength / (c(h) + strength)``, so each state's probabilities, including that of the unknown word, sum to 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from airtally.folders import materialize
from airtally.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    concat_ranges,
    row_sums,
    to_numpy,
)
from airtally.llm.automaton import ROOT, BackoffAutomaton
from airtally.llm.batches import Columns
from airtally.llm.counting import (
    Block,
    compute_corpus_totals,
    map_with_totals,
    build_word_blocks,
)
from airtally.llm.documents import written_steps

ORDER = 3
PRIOR_STRENGTH = 2000.0

# Arbitrary hashes for the document end (EOS) and start (BOS) tokens, in that order.
_BOUNDARY_TOKEN_HASHES = np.array([0x243F6A8885A308D3, 0xB7E151628AED2A6B], np.uint64)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    prior_strength: float = PRIOR_STRENGTH,
) -> DataFrame:
    """Train on documents where ``held_out`` is false or null, and return one row of scores for every document.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token; a null or empty text has only
    that token. N-grams are identified by 64-bit hashes. Duplicate rows are counted and scored separately.

    The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under the unigram model), ``score`` (the same under the full model) and
    ``perplexity``. Without training documents, every token is out of vocabulary and both scores are 0.
    """
    if order < 1 or prior_strength <= 0:
        raise ValueError("the order and the prior strength must be positive")
    with written_steps(docs.sparkSession):
        columns = col("doc_id").cast("long"), held_out.eqNullSafe(True).alias(
            "held_out"
        )
        blocks = materialize(build_word_blocks(docs, *columns))
        counts = [
            materialize(compute_corpus_totals(blocks, partial(_count_ngrams, length=n)))
            for n in range(1, order + 1)
        ]
        train_docs = blocks.select(inline("docs")).filter(~col("held_out"))
        n_tokens = train_docs.agg(F.sum(col("n_words") + 1)).first()[0] or 0
        # BOS is counted as a history but is not part of the vocabulary.
        n_types = counts[0].agg(F.sum("n_seen")).first()[0] - 1 if n_tokens else 0

    scores = map_with_totals(
        blocks,
        counts,
        _NgramModel(n_tokens, n_types, prior_strength).score,
        _SCORE_SCHEMA,
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


class _Tokens:
    """The concatenated tokens of a block's documents, with each document wrapped in BOS and EOS."""

    def __init__(self, block: Block) -> None:
        n_words = np.diff(block.bounds)
        self.end = len(block.hashes)
        self.start = len(block.hashes) + 1
        self.hashes = np.concatenate([block.hashes, _BOUNDARY_TOKEN_HASHES])
        self.bounds = lengths_to_offsets(n_words + 2)
        self.firsts = self.bounds[:-1]
        self.labels = np.full(self.bounds[-1], self.end)
        self.labels[self.firsts] = self.start
        self.labels[concat_ranges(self.firsts + 1, n_words)] = block.codes

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one position. BOS keeps its own value so histories never cross document boundaries."""
        lagged = np.roll(values, 1)
        lagged[self.firsts] = values[self.firsts]
        return lagged

    def gram_hashes(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each position, for n = 1, 2, and so on."""
        ngram_hashes = token_hashes = self.hashes[self.labels]
        while True:
            yield ngram_hashes
            ngram_hashes = combine_hashes(self.before(ngram_hashes), token_hashes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per document, excluding BOS."""
        return row_sums(np.where(self.labels == self.start, 0, values), self.bounds)


def _count_ngrams(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(block)
    keys, codes = np.unique(
        next(islice(tokens.gram_hashes(), length - 1, None)), return_inverse=True
    )
    train_mask = np.repeat(~to_numpy(block.docs["held_out"]), np.diff(tokens.bounds))
    return keys, np.bincount(codes[train_mask], minlength=len(keys))


@dataclass(frozen=True)
class _NgramModel:
    n_tokens: int
    n_types: int
    strength: float

    def score(self, block: Block, totals: list[np.ndarray]) -> Columns:
        tokens = _Tokens(block)
        label_counts = totals[0][np.unique(tokens.hashes, return_inverse=True)[1]]
        return {
            "doc_id": block.docs["doc_id"],
            "held_out": block.docs["held_out"],
            "n_tokens": np.diff(block.bounds) + 1,
            "n_known": tokens.sums((label_counts > 0)[tokens.labels]),
            "train_tokens": np.full(len(block.docs), self.n_tokens),
            "base_score": tokens.sums(
                np.log10(self._without_history(label_counts))[tokens.labels]
            ),
            "score": tokens.sums(self._compile(tokens, totals).traverse(tokens.labels)),
        }

    def _without_history(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.n_tokens + self.n_types + 1)

    def _compile(self, tokens: _Tokens, totals: list[np.ndarray]) -> BackoffAutomaton:
        """Build the part of the automaton reachable from ``tokens``. N-gram IDs follow the root, ordered by length."""
        offsets = 1 + lengths_to_offsets(
            np.array([len(order_counts) for order_counts in totals])
        )
        counts = np.concatenate([[self.n_tokens], *totals])
        history, label, backoff = (np.zeros(len(counts), np.int64) for _ in range(3))
        probability = np.ones(len(counts))

        current_ids = np.full(len(tokens.labels), ROOT)
        for offset, hashes in zip(offsets[:-1], tokens.gram_hashes()):
            start_state = current_ids[0]
            keys, codes = np.unique(hashes, return_inverse=True)
            positions = np.empty(len(keys), np.int64)
            id_range = slice(offset, offset + len(keys))
            positions[codes] = np.arange(len(codes))
            history[id_range], label[id_range] = (
                tokens.before(current_ids)[positions],
                tokens.labels[positions],
            )
            backoff[id_range], current_ids = current_ids[positions], offset + codes
            if offset == offsets[0]:
                probability[id_range] = self._without_history(counts[id_range])
            else:
                prior = self.strength * probability[backoff[id_range]]
                probability[id_range] = (counts[id_range] + prior) / (
                    counts[history[id_range]] + self.strength
                )

        # Each arc targets the longest observed history that is a suffix of its n-gram. Unknown words loop at the root.
        ngram_ids = np.arange(len(counts))
        target = np.where((counts > 0) & (ngram_ids < offsets[-2]), ngram_ids, backoff)
        target[label == tokens.start] = start_state
        arcs = np.flatnonzero((ngram_ids != ROOT) & ((counts > 0) | (history == ROOT)))
        arc_keys = history[arcs] * len(tokens.hashes) + label[arcs]
        sort_order = np.argsort(arc_keys)
        return BackoffAutomaton(
            n_labels=len(tokens.hashes),
            memory=len(totals) - 1,
            arc_keys=arc_keys[sort_order],
            arc_targets=target[arcs[sort_order]],
            arc_weights=np.log10(probability[arcs[sort_order]]),
            failure_targets=backoff[: offsets[-2]],
            failure_weights=np.log10(
                self.strength / (counts[: offsets[-2]] + self.strength)
            ),
        )
