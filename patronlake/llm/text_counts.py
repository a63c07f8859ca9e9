"""Surface-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np

from patronlake.llm.text_arrays import (
    FOLLOWING,
    SPACE,
    SYMBOL,
    TextSlab,
    duplicate_masks,
)

REPEAT_WINDOW = 3


def surface_counts(texts: TextSlab) -> dict[str, np.ndarray]:
    """Compute the following counts for each text.

    - ``n_words`` and ``word_chars``: words, and the code points in those words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    words, lines = texts.words(), texts.lines()
    starts, ngrams = words.ngrams(REPEAT_WINDOW)
    is_repeated_ngram, _ = duplicate_masks(ngrams.keys())
    in_repeat = np.zeros(len(words.hashes), bool)
    for shift in range(REPEAT_WINDOW):
        in_repeat[starts[is_repeated_ngram] + shift] = True
    _, is_duplicate_line = duplicate_masks(lines.keys())
    n_bytes = np.diff(texts.offsets) - 1
    return {
        "n_words": texts.count_items(words.owners),
        "word_chars": n_bytes - texts.count_bytes(SPACE) - texts.count_bytes(FOLLOWING),
        "n_symbols": texts.count_bytes(SYMBOL),
        "n_lines": texts.count_items(lines.owners),
        "n_dup_lines": texts.count_items(lines.owners[is_duplicate_line]),
        "n_repeat_words": texts.count_items(words.owners[in_repeat]),
    }
