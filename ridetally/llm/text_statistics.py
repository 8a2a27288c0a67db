"""Exact per-text statistics, vectorized over a block of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridetally.llm.batches import segment_sum
from ridetally.llm.words import Words, to_utf8_buffer

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_capital_words",
    "n_digits",
    "n_exclamations",
    "n_stops",
)

# Characters that are counted wherever they occur.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
    "n_stops": b".?",
}
_WHITE_SPACE = " \t\n\v\f\r"


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each non-null text.

    `word_chars` counts the code points in words. Lines are split on line feeds, and blank lines
    are ignored; `n_dup_lines` counts duplicates of an earlier line. `n_repeat_words` counts words
    in a trigram that occurs more than once in the text. `n_doubled_words` counts words that equal
    the previous word.
    """
    words = Words.of(texts)
    data, offsets = to_utf8_buffer(words.vocabulary)
    word_stats = {
        "word_chars": pc.utf8_length(words.vocabulary).to_numpy(),
        "n_capital_words": pc.utf8_is_upper(words.vocabulary).to_numpy(
            zero_copy_only=False
        ),
    }
    for name, characters in _CHARACTER_CLASSES.items():
        word_stats[name] = segment_sum(
            np.isin(np.arange(256), list(characters))[data], offsets
        )
    is_doubled = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.text_no, prepend=-1) == 0
    )
    stats = {
        "n_words": words.counts,
        "n_repeat_words": segment_sum(_repeated_trigram_mask(words), words.offsets),
        "n_distinct_words": _count_distinct(words.text_no, words.ids, len(texts)),
        "n_doubled_words": segment_sum(is_doubled, words.offsets),
        **_line_counts(texts),
        **{
            name: segment_sum(counts[words.ids], words.offsets)
            for name, counts in word_stats.items()
        },
    }
    return {name: stats[name] for name in STATISTICS}


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim(lines, _WHITE_SPACE)).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(texts)), lines_by_text.value_lengths().to_numpy()
    )[has_word]
    line_ids = lines.dictionary_encode().indices.to_numpy()[has_word]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _count_distinct(text_indices, line_ids, len(texts)),
    }


def _count_distinct(
    text_indices: np.ndarray, ids: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | ids)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_texts)


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.text_no[:-2] == words.text_no[2:])
    # Pack each trigram into one integer, using the vocabulary size as the base. Re-index the keys
    # whenever the next step could overflow.
    keys = words.text_no[starts]
    base = len(words.vocabulary)
    for shift in range(3):
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + words.ids[starts + shift]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    mask = np.zeros(len(words.ids), bool)
    mask[starts[order[np.append(duplicates, duplicates + 1)], None] + np.arange(3)] = (
        True
    )
    return mask
