"""A grammar for detecting abusive clauses, composed of five weighted transducers over word classes.

The insult and threat transducers emit a match where a pattern completes. The other three weight each match by its
context in the clause: higher if it targets someone, and much lower if it is negated, quoted or reported speech.
"""

from collections.abc import Sequence
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.arrays import distinct, concat_ranges, to_numpy
from airtally.llm.transducers import Transducer
from airtally.llm.words import TokenizedTexts

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT HARM INTENT TARGET NEGATOR REPORT QUOTE PAUSE END MATCH",
    start=0,
)

# English lexicon for each word class. Apostrophes are stripped before lookup.
INSULTS = (
    "asshole bastard bitch cretin dumbass idiot idiots imbecile jackass loser losers moron morons scum scumbag stupid"
).split()
_CUES = {
    Symbol.HARM: "beat choke destroy hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "gonna going id ill shall should wanna want will would",
    Symbol.TARGET: "u ya you your youre yourself yourselves",
    Symbol.NEGATOR: "aint arent cannot cant didnt doesnt dont isnt neither never no nobody nor not wasnt wont wouldnt",
    Symbol.REPORT: "according accused alleged called claimed claims quoted reported said says shouted told wrote",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but",
    Symbol.END: ".",
}

AIMED = 1.5
NEGATED = 0.1
REPORTED = 0.2
WITHOUT_INTENT = 0.7

# Number of tokens for which each cue stays active.
INTENT_REACH = 3
HARM_REACH = 2
TARGET_REACH = 6
NEGATOR_REACH = 4

_TOKENIZATION_RULES = (
    ("['’]", ""),
    ('[,:"“”„«»]', r" \0 "),
    (r'[^\pL\pN,:"“”„«».!?;]+', " "),
    ("[.!?;]+", " . "),
)

_Arc = tuple[int, int, float]


def _insult_arc(state: int, symbol: int) -> _Arc:
    return state, Symbol.MATCH if symbol == Symbol.INSULT else symbol, 1.0


def _threat_arc(state: int, symbol: int) -> _Arc:
    """A verb of harm and then its victim, as in "I will hurt you". A state is how long both cues still hold."""
    harm, intent = divmod(state, INTENT_REACH + 1)
    if symbol == Symbol.TARGET and harm:
        return 0, Symbol.MATCH, 1.0 if intent else WITHOUT_INTENT
    if symbol in (Symbol.END, Symbol.PAUSE):
        harm = intent = 0
    elif symbol == Symbol.HARM:
        harm, intent = HARM_REACH, intent and HARM_REACH
    else:
        harm = max(harm - 1, 0)
        intent = INTENT_REACH if symbol == Symbol.INTENT else max(intent - 1, 0)
    return harm * (INTENT_REACH + 1) + intent, symbol, 1.0


def _target_arc(state: int, symbol: int) -> _Arc:
    remaining = {Symbol.TARGET: TARGET_REACH, Symbol.END: 0}.get(
        symbol, max(state - 1, 0)
    )
    return remaining, symbol, AIMED if state and symbol == Symbol.MATCH else 1.0


def _negation_arc(state: int, symbol: int) -> _Arc:
    remaining = {Symbol.NEGATOR: NEGATOR_REACH, Symbol.PAUSE: 0, Symbol.END: 0}.get(
        symbol, max(state - 1, 0)
    )
    return remaining, symbol, NEGATED if state and symbol == Symbol.MATCH else 1.0


def _reported_speech_arc(state: int, symbol: int) -> _Arc:
    own_speech, indirect, quoted = range(3)
    transitions = {
        Symbol.REPORT: max(state, indirect),
        Symbol.QUOTE: own_speech if state == quoted else quoted,
        Symbol.END: own_speech,
    }
    return (
        transitions.get(symbol, state),
        symbol,
        REPORTED if state != own_speech and symbol == Symbol.MATCH else 1.0,
    )


GRAMMAR = reduce(
    Transducer.compose,
    (
        Transducer.of(arc, len(Symbol))
        for arc in (
            _insult_arc,
            _threat_arc,
            _target_arc,
            _negation_arc,
            _reported_speech_arc,
        )
    ),
)


class Matches(NamedTuple):
    """Parallel arrays of each match's row index, term index, weight and clause token range.

    Threats use the term index after the last insult.
    """

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    clause_starts: np.ndarray
    clause_stops: np.ndarray


def tokenize_clauses(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase words, quotes and pause punctuation, ending each sentence, line and text with a period."""

    def normalize(words: pa.Array) -> pa.Array:
        words = pc.utf8_lower(words)
        for pattern, replacement in _TOKENIZATION_RULES:
            words = pc.replace_substring_regex(words, pattern, replacement)
        return words

    terminated = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )
    return TokenizedTexts.of(pc.replace_substring(terminated, "\n", " . ")).rewritten(
        normalize
    )


def extract_stems(vocabulary: pa.Array, length: int) -> pa.Array:
    """Append a space to each word and take the first ``length`` characters. A trailing space marks a whole word."""
    padded = pc.binary_join_element_wise(
        vocabulary, pa.scalar("", vocabulary.type), pa.scalar(" ", vocabulary.type)
    )
    return pc.utf8_slice_codeunits(padded, 0, length)


def find_matches(tokens: TokenizedTexts, insults: Sequence[str]) -> Matches:
    """Run the grammar over candidate clauses, mapping words to insult stems by longest prefix match."""
    terms = np.full(len(tokens.vocabulary), len(insults))
    for length in sorted(set(map(len, insults))):
        insult_indices = to_numpy(
            pc.index_in(
                extract_stems(tokens.vocabulary, length), pa.array(insults)
            ).fill_null(-1)
        )
        terms = np.where(insult_indices >= 0, insult_indices, terms)
    classes = np.where(terms < len(insults), Symbol.INSULT, Symbol.WORD).astype(np.int8)
    for symbol, words in _CUES.items():
        classes[to_numpy(pc.is_in(tokens.vocabulary, pa.array(words.split())))] = symbol
    terms[classes != Symbol.INSULT] = len(insults)

    # A period resets every transducer, so clauses without an insult or a harm verb can be skipped.
    symbols = classes[tokens.codes]
    clause_offsets = np.append(0, np.flatnonzero(symbols == Symbol.END) + 1)
    triggers = np.flatnonzero((symbols == Symbol.INSULT) | (symbols == Symbol.HARM))
    clauses = distinct(np.searchsorted(clause_offsets, triggers, "right") - 1)
    positions = concat_ranges(clause_offsets[clauses], np.diff(clause_offsets)[clauses])

    outputs, weights = GRAMMAR.run(symbols[positions])
    positions, weights = (
        positions[outputs == Symbol.MATCH],
        weights[outputs == Symbol.MATCH],
    )
    rows, clauses = (
        np.searchsorted(offsets, positions, "right") - 1
        for offsets in (tokens.bounds, clause_offsets)
    )
    return Matches(
        rows,
        terms[tokens.codes[positions]],
        weights,
        clause_offsets[clauses],
        clause_offsets[clauses + 1] - 1,
    )
