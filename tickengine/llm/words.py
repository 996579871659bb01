"""Vectorised word tokenisation of text batches, with rolling n-gram hashes."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickengine.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    hash_slices,
    list_array,
    mix,
    concat_ranges,
    bounds_to_segment_ids,
)

# Regex classes for word characters. Both match every non-ASCII character.
NON_SPACE = r"[^\x20\x09-\x0D]"
LOWER_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class TextBatch:
    """Texts stored as contiguous UTF-8 ``data`` with offsets in ``bounds``. Nulls become empty."""

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.buffer = content[bounds[0] : bounds[-1]]
        self.data = self.buffer.to_pybytes()
        self.bounds = bounds - bounds[0]
        self.bytes = np.frombuffer(self.data, np.uint8)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def matches(self, byte_class: str) -> np.ndarray:
        """Return a mask of the bytes that match a regex character class."""
        table = bytearray(256)
        for (value,) in re.findall(byte_class.encode(), bytes(range(256))):
            table[value] = True
        return np.frombuffer(self.data.translate(table), bool)

    def begins_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return (self.bytes & 0xC0) != 0x80

    def characters_before(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets within the batch."""
        return offsets - np.searchsorted(
            np.flatnonzero(~self.begins_character()), offsets
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the substrings between pairs of byte offsets."""
        content = pa.py_buffer(self.bytes[concat_ranges(starts, ends - starts)])
        offsets = pa.py_buffer(sizes_to_bounds(ends - starts))
        return pa.LargeStringArray.from_buffers(len(starts), offsets, content)


class WordBatch:
    """The words in ``texts``, defined as runs of ``word_mask`` bytes and indexed across the batch.

    Word ``i`` spans bytes ``starts[i]`` to ``ends[i]`` and belongs to text ``text_of[i]``, which has
    ``room[i]`` words remaining, including this one. Text ``t`` starts at word index ``bounds[t]``.
    """

    def __init__(self, texts: TextBatch, word_mask: np.ndarray):
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
        continues_word[texts.bounds] = False
        self.texts = texts
        self.starts = np.flatnonzero(word_mask > continues_word[:-1])
        self.ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = bounds_to_segment_ids(self.bounds)
        self.room = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.texts.data, self.starts, self.ends)

    def position(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its text."""
        return word_indices - self.bounds[self.text_of[word_indices]]

    def character_spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return two rows of per-text character offsets: ``first`` starts and ``last`` ends."""
        byte_offsets = [
            self.texts.bounds[self.text_of[first]],
            self.starts[first],
            self.ends[last],
        ]
        char_offsets = self.texts.characters_before(np.stack(byte_offsets))
        return char_offsets[1:] - char_offsets[0]

    def phrases(self, first: np.ndarray, length: int) -> pa.Array:
        """Return the space-joined n-gram of ``length`` words starting at each ``first`` index."""
        word_indices = (first[:, None] + np.arange(length)).ravel()
        tokens = self.texts.slices(self.starts[word_indices], self.ends[word_indices])
        space = pa.scalar(" ", pa.large_string())
        return pc.binary_join(
            list_array(np.arange(len(first) + 1) * length, tokens), space
        )


def split_words(
    texts: pa.Array, word_class: str = NON_SPACE, lower: bool = False
) -> WordBatch:
    """Tokenise each text into runs of ``word_class``, lowercasing A-Z first if ``lower`` is set."""
    batch = TextBatch(pc.ascii_lower(texts) if lower else texts)
    return WordBatch(batch, batch.matches(word_class))


class RollingHash:
    """Polynomial rolling hash over a sequence. Hashes a window of any length in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )
        self._unwind = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_64_INVERSE))

    def at(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the windows that start at ``first``."""
        return mix(
            (self._sums[first + length] - self._sums[first]) * self._unwind[first]
        )

    def everywhere(self, length: int) -> np.ndarray:
        """Return the hashes of all windows of the given length, in order."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return mix(window_sums * self._unwind[: len(window_sums)])
