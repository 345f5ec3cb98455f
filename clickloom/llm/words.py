"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.arrays import (
    GOLDEN_GAMMA,
    extract_byte_ranges,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of `data`. Text i contains words `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def stems(self, length: int) -> "Words":
        """Return the first `length` bytes of every word longer than `length` bytes."""
        word_indices = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[word_indices]
        return Words(
            self.data,
            starts,
            starts + length,
            np.searchsorted(word_indices, self.offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(content + remaining.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        tail_offsets = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + tail_offsets,
            lengths[word_indices] - tail_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def passages(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return the bytes spanned by each word range from `start` to `end` (exclusive)."""
        return extract_byte_ranges(self.data, self.starts[start], self.ends[end - 1])


def split_at_whitespace(texts: pa.Array, *, fold_ascii_case: bool = False) -> Words:
    """Tokenize texts on ASCII whitespace, optionally lowercasing ASCII letters."""
    data, offsets = flatten_bytes(texts)
    if fold_ascii_case:
        data = data + _in_char_range(data, "A", "Z") * np.uint8(32)
    return _words_from_mask(
        data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def split_at_punctuation(texts: pa.Array) -> Words:
    """Lowercase texts and tokenize on whitespace and on ASCII, Latin-1 and Unicode general punctuation."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # In UTF-8, U+0080 to U+00BF start with C2, and U+2000 to U+203F with E2 80.
    latin_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    is_word_byte[
        np.concatenate(
            (
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            )
        )
    ] = False
    return _words_from_mask(data, offsets, is_word_byte)


def _in_char_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )
