"""Per-language character and word frequency profiles for typical prose."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class LanguageProfile:
    """Expected relative frequencies of character classes and of the most common words.

    ``characters`` lists lower-case and caseless letters, whitespace, upper-case letters, digits,
    sentence punctuation and everything else. ``words`` maps lower-case words to their fraction of
    all words.
    """

    characters: tuple[float, ...]
    words: Mapping[str, float]


def _parse_word_frequencies(text: str) -> dict[str, float]:
    entries = (entry.split() for entry in text.split(","))
    return {word: float(percent) / 100 for word, percent in entries}


# Approximate frequencies for written prose. Use ``quality.fit_language_profiles`` for other text.
LANGUAGE_PROFILES = {
    "de": LanguageProfile(
        (0.78, 0.14, 0.045, 0.008, 0.026, 0.001),
        _parse_word_frequencies(
            "der 3.2, die 3.1, und 2.5, in 1.7, den 1.1, von 1.0, zu 1.0, das 1.0, mit 0.9,"
            "sich 0.8, des 0.7, auf 0.7, für 0.7, ist 0.7, im 0.7, nicht 0.7"
        ),
    ),
    "en": LanguageProfile(
        (0.765, 0.17, 0.03, 0.008, 0.026, 0.001),
        _parse_word_frequencies(
            "the 6.0, of 3.1, and 2.7, to 2.5, a 2.1, in 1.9, that 1.0, is 1.0, it 0.9, for 0.9,"
            "was 0.8, on 0.7, with 0.7, as 0.6, be 0.6, by 0.5"
        ),
    ),
    "es": LanguageProfile(
        (0.775, 0.167, 0.025, 0.008, 0.024, 0.001),
        _parse_word_frequencies(
            "de 6.5, la 4.0, que 3.0, el 2.9, en 2.7, y 2.7, a 2.1, los 1.7, se 1.3, del 1.2,"
            "las 1.1, un 1.1, por 1.0, con 0.9, no 0.9, una 0.9"
        ),
    ),
    "fr": LanguageProfile(
        (0.77, 0.163, 0.022, 0.008, 0.036, 0.001),
        _parse_word_frequencies(
            "de 5.0, la 2.8, le 2.2, et 2.1, à 1.8, les 1.8, des 1.6, en 1.3, un 1.1, du 1.1,"
            "une 0.9, est 0.9, que 0.9, pour 0.8, qui 0.8, dans 0.8"
        ),
    ),
}
