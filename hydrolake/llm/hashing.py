"""Vectorized hashing of words and character n-grams over batches of texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from hydrolake.llm.batches import lengths_to_offsets

MAX_GRAM_LENGTH = 8
_SPACE = ord(" ")
# Odd multipliers with well-mixed bits: 2^32 and 2^64 divided by the golden ratio.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that any of the output bits can be used for bucketing."""
    values = (values ^ (values >> 31)) * _GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * _GOLDEN_RATIO_64
    return values ^ (values >> 32)


@dataclass(frozen=True)
class WordSpans:
    """Word start and stop positions in a `Characters` buffer. `offsets` groups words by text."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Characters:
    """The code points of a batch of texts, each with a leading space and trailing space padding.

    `starts` indexes the leading spaces and `stops` the padding. The padding is long enough that an
    n-gram starting within one text never reaches the next.
    """

    points: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        """Encode texts as code points without normalization."""
        padding = " " * MAX_GRAM_LENGTH
        joined = "".join(f" {text}{padding}" for text in texts)
        offsets = lengths_to_offsets(
            [1 + len(text) + MAX_GRAM_LENGTH for text in texts]
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        return cls(code_points, offsets[:-1], offsets[1:] - MAX_GRAM_LENGTH)

    @classmethod
    def letters_of(cls, texts: Sequence[str]) -> "Characters":
        """Encode lowercased texts, replacing everything except Unicode letters with spaces."""
        characters = cls.of([text.lower() for text in texts])
        char_map = np.arange(characters.points.max(initial=_SPACE) + 1, dtype=np.uint32)
        char_map[~np.char.isalpha(char_map.view("U1"))] = _SPACE
        return replace(characters, points=char_map.take(characters.points))

    def words(self) -> WordSpans:
        """Return the spans of words delimited by spaces and control characters."""
        in_word = self.points > _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, stops = boundaries[::2], boundaries[1::2]
        return WordSpans(
            starts, stops, np.append(np.searchsorted(starts, self.starts), len(starts))
        )

    def word_hashes(self, words: WordSpans) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word."""
        powers = np.cumprod(np.full(len(self.points), _GOLDEN_RATIO_64))
        prefix_hashes = np.cumsum(powers * self.points)
        shifted_hashes = (
            prefix_hashes[words.stops - 1] - prefix_hashes[words.starts - 1]
        )
        # Make hashes position-independent: shift each to the end of the array, then back to zero.
        inverse_power = np.uint64(pow(int(_GOLDEN_RATIO_64), -len(powers), 2**64))
        return mix64(
            shifted_hashes * powers[len(powers) - words.starts] * inverse_power
        )

    def gram_buckets(self, lengths: Sequence[int], bits: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket of the n-gram starting at each position."""
        if not 0 < min(lengths) <= max(lengths) <= MAX_GRAM_LENGTH:
            raise ValueError(f"n-grams have 1 to {MAX_GRAM_LENGTH} characters")
        count = max(len(self.points) - MAX_GRAM_LENGTH + 1, 0)
        hashes = np.ones(count, np.uint32)
        for length in range(1, max(lengths) + 1):
            hashes ^= hashes >> 15
            hashes ^= self.points[length - 1 : length - 1 + count]
            hashes *= _GOLDEN_RATIO_32
            if length in lengths:
                yield hashes >> (32 - bits)
