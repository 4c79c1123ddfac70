"""Helpers for building small test corpora. All texts, labels and benchmark items are synthetic."""

import random
import re
import string

from tests.support import make_df

SYLLABLES = ["ka", "lo", "mi", "nu", "pé", "ra", "so", "ti", "vü", "wen"]
WORDS = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ["", *SYLLABLES]]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words):
    """Generate text whose word frequencies follow a Zipf distribution, as in natural language."""
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    return " ".join(random.Random(seed).choices(WORDS, weights, k=n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\nthree",
    "no\u00a0break ÉCOLE école 漢字 🙂🙂 \x00 <s> </s> \u2581\u2581 a\u2028b",
    "x" * 70_000,
    "la " * 5_000,
    generate_text("long", 60_000),
]


def documents(spark, texts):
    """Create a multi-partition DataFrame with one row per text and ids starting at 0."""
    return make_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3)


def spaced_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def letter_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}
