"""Text statistics that distinguish prose from noise, transformed to be approximately normal."""

from __future__ import annotations

import unicodedata
from collections import Counter
from math import log1p
from operator import eq

import numpy as np

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "words_without_letters",
    "short_words",
    "commonest_word",
    "repeated_words",
    "stuttered_words",
    "repeated_lines",
    "unfinished_lines",
)

_OTHER, _CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL = range(5)
_SENTENCE_MARKS = ".,;:?'\"()-–—‘’“”«»。、，"
_LINE_ENDS = tuple('.?!"”»。')

# Smooth ratios with a prior of this many neutral words per text. Otherwise a three-word text
# could be an outlier by chance.
_PRIOR_WORDS = 30
_PRIOR_WORD_LENGTH = 5


def _classify_char(character: str) -> int:
    if character in _SENTENCE_MARKS:
        return _SENTENCE_MARK
    category = unicodedata.category(character)
    if character.isspace() or category[0] in "LM":
        return _CAPITAL if category == "Lu" else _OTHER
    return _DIGIT if category[0] == "N" else _SYMBOL


# Code points beyond this lookup table, mostly emoji, are clipped to its last entry, a symbol.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


def text_statistics(text: str) -> list[float]:
    """Compute ``STATISTICS``, applying log1p to sizes and the arcsine square root to ratios."""
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_counts = Counter(words)
    code_points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    char_class_counts = np.bincount(
        _CHAR_CLASSES.take(code_points, mode="clip"), minlength=5
    )
    word_lengths = np.fromiter(map(len, word_counts), np.int64, len(word_counts))
    frequencies = np.fromiter(word_counts.values(), np.int64, len(word_counts))
    non_lowercase = [word for word in word_counts if not word.islower()]
    smoothed_words = len(words) + _PRIOR_WORDS
    smoothed_lines = len(lines) + 2
    smoothed_chars = word_lengths @ frequencies + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    ratios = [
        *(char_class_counts[1:] / smoothed_chars),
        sum(
            word_counts[word]
            for word in non_lowercase
            if not any(map(str.isalpha, word))
        )
        / smoothed_words,
        frequencies[word_lengths <= 3].sum() / smoothed_words,
        frequencies.max(initial=0) / smoothed_words,
        (len(words) - len(word_counts)) / smoothed_words,
        sum(map(eq, words, words[1:])) / smoothed_words,
        (len(lines) - len(set(lines))) / smoothed_lines,
        sum(not line.endswith(_LINE_ENDS) for line in lines) / smoothed_lines,
    ]
    sizes = [
        len(words),
        smoothed_chars / smoothed_words,
        smoothed_words / smoothed_lines,
    ]
    return [*map(log1p, sizes), *np.arcsin(np.sqrt(np.minimum(ratios, 1.0))).tolist()]
