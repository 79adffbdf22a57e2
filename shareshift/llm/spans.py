"""Split batches of text into words inside a task, operating on UTF-8 bytes rather than Python strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2**20
SPACE = 0x20

# 2^64 divided by the golden ratio: an odd multiplier with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of whole rows whose ``text`` exceeds ``limit`` bytes by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        block_starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
        )
        for start, end in zip(block_starts, [*block_starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment ``values[offsets[i]:offsets[i + 1]]``."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


@dataclass
class TextBuffer:
    """Texts concatenated in one byte buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return the character class (0 to 255) of every byte, calling ``classify`` once per distinct character."""
        ascii_table = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ) + bytes(128)
        classes = np.frombuffer(bytearray(self.data).translate(ascii_table), np.uint8)
        if len(non_ascii := np.flatnonzero(self.data >= 0x80)):
            code_points = decode_code_points(self.data[non_ascii])
            distinct_code_points = np.flatnonzero(np.bincount(code_points))
            class_lookup = np.zeros(distinct_code_points[-1] + 1, np.uint8)
            class_lookup[distinct_code_points] = [
                classify(chr(code_point)) for code_point in distinct_code_points
            ]
            classes[non_ascii] = np.repeat(
                class_lookup[code_points],
                2 + (code_points >= 0x800) + (code_points >= 0x10000),
            )
        return classes

    def runs(self, classes: np.ndarray) -> Spans:
        """Return the maximal runs of a single class within each text, excluding class 0."""
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
        return Spans(self, boundaries[nonzero_runs], boundaries[nonzero_runs + 1])

    def words(self) -> Spans:
        """Split on ASCII whitespace, returning spans over a copy with whitespace collapsed to single spaces.

        Any sequence of consecutive words is then a single slice of that copy, already joined by spaces.
        """
        is_word_byte = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        keep_mask = is_word_byte.copy()
        keep_mask[1:] |= is_word_byte[:-1]
        offsets = self.offsets - np.searchsorted(
            np.flatnonzero(~keep_mask), self.offsets
        )
        normalized = TextBuffer(
            np.where(is_word_byte, self.data, np.uint8(SPACE))[keep_mask], offsets
        )
        return normalized.runs(normalized.data != SPACE)


@dataclass
class Spans:
    """Sorted, non-overlapping byte ranges of ``texts``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """Span offsets per text: text ``i`` contains spans ``offsets[i]:offsets[i + 1]``."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text containing each span."""
        counts = np.diff(self.offsets)
        return np.repeat(np.arange(len(counts)), counts)

    def run_starts(self, size: int) -> np.ndarray:
        """Return the start index of each window of ``size`` consecutive spans within a single text."""
        rows = self.rows
        return np.flatnonzero(rows[: max(len(rows) - size + 1, 0)] == rows[size - 1 :])

    def slices(self, start_indices: np.ndarray, end_indices: np.ndarray) -> list[bytes]:
        """Return the bytes of each span range from ``start_indices`` (inclusive) to ``end_indices`` (exclusive)."""
        data = self.texts.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[start_indices].tolist(), self.ends[end_indices - 1].tolist()
            )
        ]

    def distinct(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the spans, returning the distinct strings and each span's index into them."""
        if not (count := len(self.starts)):
            return pa.array([], pa.string()), np.zeros(0, np.int32)
        # Build a zero-copy array over the text buffer in which each gap between spans is a null entry.
        value_offsets = np.empty(2 * count, np.int32)
        value_offsets[0::2], value_offsets[1::2] = self.starts, self.ends
        validity_bitmap = np.full(count // 4 + 1, 0b01010101, np.uint8)
        buffers = [
            pa.py_buffer(part)
            for part in (validity_bitmap, value_offsets, self.texts.data)
        ]
        encoded = pa.Array.from_buffers(
            pa.string(), 2 * count - 1, buffers
        ).dictionary_encode()
        return (
            encoded.dictionary,
            np.frombuffer(encoded.indices.buffers()[1], np.int32, 2 * count - 1)[
                ::2
            ].copy(),
        )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one combined hash per sliding window of ``size`` hashes, indexed by window start."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, size):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return combined
