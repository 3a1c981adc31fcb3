"""Helpers for building small document tables. All text here is synthetic test data."""

import random
import re
import string

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON_WORDS = "the of and a to in is that it was".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words):
    """Generate sentences of random pseudowords, with about a third of the words drawn from ``COMMON_WORDS``."""
    rng = random.Random(seed)

    def generate_word():
        pseudoword = "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeioué")
            for _ in range(rng.randint(2, 4))
        )
        return rng.choice(COMMON_WORDS) if rng.random() < 0.35 else pseudoword

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    ).strip()


def replace_random_words(text, seed, n_edits):
    """Return the text after ``n_edits`` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return (doc_id, text) rows covering nulls, blank text, unusual characters, duplicate IDs and duplicate rows."""
    duplicate_text = generate_text("twice", 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "É ÉCOLE no break 漢字、かな。 😀\x00\x1c é it's <|endoftext|> " * 9),
        (None, generate_text("no id", 50)),
        (None, None),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, generate_text("one id", 40)),
        (9007, generate_text("two texts", 40)),
        (-5, "a" * 450),
    ]


def table(spark, rows, partitions=3):
    """Build a documents DataFrame from (doc_id, text) rows, optionally followed by language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(full_rows, partitions), DOCUMENT_SCHEMA
    )


def with_conflicting_columns(docs, *names):
    """Add columns whose names collide with those an operator uses internally."""
    return docs.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
