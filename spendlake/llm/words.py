"""Vectorized tokenization and 64-bit hashing of words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendlake.llm.arrays import (
    GOLDEN,
    counts_to_offsets,
    from_binary_array,
    mix,
    ranges,
    row_sums,
    run_start_mask,
)

LONG_WORD = 48
# Code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, ideographs.
UNSPACED_SCRIPTS = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0x20000, 0x40000),
]
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
        """Build words from contiguous runs in ``word_mask``. Every text must end with a non-word byte."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def split_unspaced(self) -> Words:
        """Split scripts written without spaces into one word per character. ``data`` must be UTF-8."""
        char_starts = np.flatnonzero(self.data >= 0xE0)
        lead, second, third = (
            self.data[char_starts + i].astype(np.int64) for i in range(3)
        )
        is_four_byte = lead >= 0xF0
        # The last byte of a four-byte character does not affect which script range it falls in.
        code_points = (
            (lead & 15) << 12 | (second & 63) << 6 | third & 63
        ) << 6 * is_four_byte
        is_unspaced = (
            np.searchsorted(np.ravel(UNSPACED_SCRIPTS), code_points, "right") % 2 == 1
        )
        if not is_unspaced.any():
            return self
        splits = np.append(
            char_starts[is_unspaced], (char_starts + 3 + is_four_byte)[is_unspaced]
        )
        splits = np.setdiff1d(splits, np.append(self.starts, self.ends))
        starts = np.sort(np.append(self.starts, splits))
        ends = np.sort(np.append(self.ends, splits))
        return Words(
            self.data,
            starts,
            ends,
            starts.searchsorted(np.append(self.starts, len(self.data))[self.bounds]),
        )


def encode_utf8(
    texts: pa.Array, prefix: str = "", suffix: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, and return the UTF-8 bytes and text offsets."""
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return from_binary_array(
        pc.binary_join_element_wise(prefix_scalar, texts, suffix_scalar, separator)
    )


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return in unsigned ``codes``."""
    return (codes == 32) | (codes - 9 < 5)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and tokenize on ASCII whitespace."""
    data, offsets = encode_utf8(pc.ascii_lower(texts))
    return Words.of(data, offsets, ~is_space(data))


def extract_alphanumeric_words(texts: pa.Array) -> Words:
    """Extract lowercase alphanumeric words in any script, splitting on whitespace and punctuation."""
    data, offsets = encode_utf8(pc.utf8_lower(texts))
    word_mask = (data >= 128) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # In UTF-8, Latin-1 punctuation starts with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    # Full-width forms start with EF BC; their punctuation lies before the digits and between digits and letters.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(data >= 0xE2)
    lead = data[three_byte]
    second = data[three_byte + 1]
    third = data[three_byte + 2]
    is_full_width_punct = (
        (lead == 0xEF) & (second == 0xBC) & (third <= 0xA0) & (third - 0x90 >= 10)
    )
    three_byte = three_byte[(lead <= 0xE3) & (second == 0x80) | is_full_width_punct]
    word_mask[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return Words.of(data, offsets, word_mask)


def byte_lanes(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of ``data``."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges. Short spans are vectorized, eight bytes at a time; long spans are hashed individually."""
    lanes, lengths = byte_lanes(data), ends - starts
    hashes = mix(
        mix(lanes[starts] & _LANE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    active = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    for offset in range(8, LONG_WORD, 8):
        remaining = lengths[active] - offset
        hashes[active] = mix(
            hashes[active]
            ^ (lanes[starts[active] + offset] & _LANE_MASKS[np.minimum(remaining, 8)])
        )
        active = active[remaining > 8]
    long_ids = np.flatnonzero(lengths > LONG_WORD)
    view = memoryview(data)
    spans = zip(starts[long_ids].tolist(), ends[long_ids].tolist())
    hashes[long_ids] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's shingles of ``width`` words.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    counts = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(counts)) * width
    padded = np.zeros(len(words) + (len(counts) + 1) * width, np.uint64)
    padded[ranges(starts, counts)] = words
    hashes = padded[:-width].copy()
    for step in range(1, width):
        hashes *= GOLDEN
        hashes += padded[step : step - width]
    n_shingles = np.maximum(counts - width + 1, counts > 0)
    return mix(hashes[ranges(starts, n_shingles)]), counts_to_offsets(n_shingles)


def sort_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], counts_to_offsets(row_sums(is_first, offsets))
