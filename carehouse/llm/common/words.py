"""Split a batch of texts into words and hash them without allocating a string per word."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carehouse.llm.common.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from carehouse.llm.common.batches import to_binary_array, flatten_bytes

_SPACE = 0x20
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
)

# UTF-8 prefixes and byte lengths of Latin-1 symbols, general punctuation and CJK punctuation.
_MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


@dataclass(frozen=True)
class Words:
    """Word spans in a byte buffer, each belonging to one of `text_count` texts."""

    # At least seven bytes of padding follow the last word, so any word can be read in 8-byte chunks.
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    text_count: int

    @classmethod
    def whole(cls, values: pa.Array) -> "Words":
        """Treat each value as a single word."""
        data, offsets = flatten_bytes(values)
        return cls(
            np.pad(data, (0, 8)),
            offsets[:-1],
            np.diff(offsets),
            np.arange(len(values)),
            len(values),
        )

    def __getitem__(self, selector: np.ndarray) -> "Words":
        return replace(
            self,
            starts=self.starts[selector],
            lengths=self.lengths[selector],
            texts=self.texts[selector],
        )

    def with_lengths(self, lengths: np.ndarray) -> "Words":
        return replace(self, lengths=lengths)

    def offsets(self) -> np.ndarray:
        """Return the offsets of each text's words. Requires the words to be in their original order."""
        return np.searchsorted(self.texts, np.arange(self.text_count + 1))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets())

    def strings(self) -> pa.Array:
        return to_binary_array(
            self.data[concat_ranges(self.starts, self.lengths)],
            sizes_to_offsets(self.lengths),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            self._mixed_eight(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = self._mixed_eight(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunk_hashes + chunk_offsets.view(np.uint64)),
            sizes_to_offsets(extra_chunks)[:-1],
        )
        return hashes

    def _mixed_eight(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return mix64(
            uint64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on spaces, tabs and line breaks (0x09 to 0x0D)."""
    data, offsets = _pad_and_flatten(pc.ascii_lower(texts))
    return _words_from_mask(
        data, offsets, (data != _SPACE) & ((data < 0x09) | (data > 0x0D))
    )


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation. Each word is followed by a space in the buffer."""
    data, offsets = _pad_and_flatten(pc.utf8_lower(texts))
    data = np.frombuffer(
        bytearray(data).translate(_ASCII_PUNCTUATION_TO_SPACE), np.uint8
    )
    multibyte_starts = np.flatnonzero(data >= 0xC0)
    for prefix, length in _MULTIBYTE_PUNCTUATION:
        _overwrite(data, multibyte_starts, prefix, b" " * length)
    _overwrite(data, multibyte_starts, "ß".encode(), b"ss")
    return _words_from_mask(data, offsets, data != _SPACE)


def _pad_and_flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(
        pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b" " * 8, b"")
    )


def _overwrite(
    data: np.ndarray, positions: np.ndarray, prefix: bytes, replacement: bytes
) -> None:
    for offset, byte in enumerate(prefix):
        positions = positions[data[positions + offset] == byte]
    for offset, byte in enumerate(replacement):
        data[positions + offset] = byte


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    return Words(
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        offsets_to_row_indices(np.searchsorted(starts, offsets)),
        len(offsets) - 1,
    )
