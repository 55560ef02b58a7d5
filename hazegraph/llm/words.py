"""Vectorized word tokenization for batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hazegraph.llm.arrays import lengths_to_offsets, span_hashes

_WORDS_PER_BATCH = 2**14


class Words(NamedTuple):
    """Word spans for a batch of texts. A word is a maximal run of letters and digits, lowercased.

    `symbols` holds the code points of all texts, with a space around each text and in place of
    each non-word character. Text i contains the words in the range `bounds[i]:bounds[i + 1]`.
    """

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(hashes), _WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
            starts = self.starts[batch]
            ends = self.ends[batch]
            offset = self.starts[batch_start]
            symbols = self.symbols[offset : ends[-1]]
            hashes[batch] = span_hashes(symbols, starts - offset, ends - offset)
        return hashes


def split_words(texts: Sequence[bytes], digits: bool = True) -> Words:
    """Split UTF-8 texts into words. If `digits` is false, only letters count as word characters."""
    lowercased = [text.decode(errors="replace").lower() for text in texts]
    characters = np.frombuffer(
        " ".join(["", *lowercased, ""]).encode("utf-32-le"), "<U1"
    )
    is_word_char = (
        np.char.isalnum(characters) if digits else np.char.isalpha(characters)
    )
    word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in lowercased])
    )
    return Words(
        np.where(is_word_char, characters.view("<u4"), ord(" ")), starts, ends, bounds
    )
