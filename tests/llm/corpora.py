"""Small test corpora. All text is synthetic."""

import random

from patronlake.workspace import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "a b   naïve 漢字 😀\x00 x\x1cy",
    "same line\nsame line\r\nsame line\n\n \n\n \nlast",
    "#*$%&|<> a b c a b c a b",
    "x" * 5000,
]


def random_text(seed, num_words):
    """Generate random text in which word 5-grams are unlikely to repeat."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "pu", "ra", "si", "tü", "ve", "zo"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edited(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text):
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def create_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame with the rows spread across multiple partitions."""
    return create_small_df(spark, rows, schema).repartition(3)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts))
