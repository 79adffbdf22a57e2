"""A SentencePiece model file, unigram or BPE, made ready for use inside a task."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from shareshift.llm.piece_lattice import Lattice
from shareshift.llm.spans import Spans, TextBuffer, to_list_array, sizes_to_offsets

WORD_BOUNDARY_MARKER = "▁"
WORDS_PER_CHUNK = 50_000

# Field numbers and enumerations of the model file's protocol buffer messages.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE = 3
MARK_AS_SUFFIX = 24
UNKNOWN_SURFACE = 44
ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES = 3, 4
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# A user-defined piece of a unigram model scores this much for each byte after its first.
USER_DEFINED_BONUS = 0.1


class SentencePieceModel:
    """Cuts texts into marked words, words into piece ids, and ids back into text."""

    def __init__(self, content: bytes) -> None:
        parts = list(_fields(content))
        trainer, normalizer = (
            dict(
                _fields(b"".join(value for number, value in parts if number == wanted))
            )
            for wanted in (TRAINER, NORMALIZER)
        )
        entries = [dict(_fields(value)) for number, value in parts if number == PIECES]
        texts = [entry[PIECE_TEXT].decode() for entry in entries]
        kinds = [entry.get(PIECE_TYPE, NORMAL) for entry in entries]
        self._ids = {
            text: number for number, text in enumerate(texts) if kinds[number] == NORMAL
        }
        self._reserved = {
            text: number
            for number, text in enumerate(texts)
            if kinds[number] == USER_DEFINED
        }
        if trainer.get(MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE) or UNUSED in kinds:
            raise ValueError(
                "only unigram and BPE models without unused pieces are supported"
            )
        scores = [
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ]
        if trainer.get(MODEL_TYPE) != BPE:
            for text, number in self._reserved.items():
                scores[number] = USER_DEFINED_BONUS * (len(text.encode()) - 1)
            self._ids = self._ids | self._reserved
            self._reserved = {}
        if trainer.get(MARK_AS_SUFFIX) or any(
            WORD_BOUNDARY_MARKER in text.lstrip(WORD_BOUNDARY_MARKER)
            for text in self._ids
        ):
            raise ValueError("models whose pieces reach across words are not supported")

        self._lattice = Lattice(
            {text: scores[at] for text, at in self._ids.items()},
            trainer.get(MODEL_TYPE) == BPE,
        )
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=content
        ).normalize
        self._unknown_id = kinds.index(UNKNOWN)
        self._byte_ids = {
            int(text[1:-1], 16): number
            for number, text in enumerate(texts)
            if kinds[number] == BYTE
        }
        self._cuts_at_lines = bool(self._byte_ids) and not any(
            "\n" in text for text in self._ids
        )
        longest_first = sorted(
            (text.encode() for text in self._reserved), key=len, reverse=True
        )
        self._reserved_pattern = re.compile(b"|".join(map(re.escape, longest_first)))

        visible = self._ids.keys() | self._reserved.keys()
        surfaces = [
            text.replace(WORD_BOUNDARY_MARKER, " ").encode() if text in visible else b""
            for text in texts
        ]
        surfaces[self._unknown_id] = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        for byte, number in self._byte_ids.items():
            surfaces[number] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        trims, adds_prefix = (
            normalizer.get(setting, True)
            for setting in (REMOVE_EXTRA_SPACES, ADD_DUMMY_PREFIX)
        )
        # Decoding passes over some pieces at the start of a text, and takes the mark off the next one.
        self._passed_over = (np.array(kinds) == CONTROL) | [
            bool(trims) and text == WORD_BOUNDARY_MARKER for text in texts
        ]
        self._loses_mark = np.array(
            [
                bool(trims or adds_prefix) and text.startswith(WORD_BOUNDARY_MARKER)
                for text in texts
            ]
        )

    def marked_words(self, texts: pa.Array) -> Spans:
        """Normalise texts by the model's rules, and cut them wherever no piece can cross.

        In BPE a user-defined piece never merges with its neighbours, and so is a word of its own.
        In a unigram model it competes with the other pieces.
        """
        block = TextBuffer.of(
            pa.array([self._normalize(text) for text in texts.to_pylist()], pa.string())
        )
        data, (first, second, third) = block.data, WORD_BOUNDARY_MARKER.encode()
        marks = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        cuts = np.zeros(len(data) + 1, bool)
        cuts[block.offsets] = cuts[marks[np.diff(marks, prepend=-4) > 3]] = True
        if self._cuts_at_lines:
            line_ends = np.flatnonzero(data == ord("\n"))
            cuts[line_ends] = cuts[line_ends + 1] = True
        if self._reserved:
            raw = data.tobytes()
            offsets = block.offsets.tolist()
            for start, end in zip(offsets, offsets[1:]):
                for match in self._reserved_pattern.finditer(raw, start, end):
                    cuts[match.start() : match.end()] = False
                    cuts[match.start()] = cuts[match.end()] = True
        bounds = np.flatnonzero(cuts)
        return Spans(block, bounds[:-1], bounds[1:])

    def segment(self, words: pa.Array) -> pa.ListArray:
        """The piece ids of each marked word, found in one depth-first walk over their trie."""
        order = pc.sort_indices(words).to_numpy()
        found = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(order), WORDS_PER_CHUNK):
            branch = words.take(order[start : start + WORDS_PER_CHUNK]).to_numpy(
                zero_copy_only=False
            )
            ids, sizes = [], []
            for word, pieces in zip(branch, self._lattice.segment(branch)):
                numbers = (
                    [self._reserved[word]]
                    if word in self._reserved
                    else list(map(self._ids.get, pieces))
                )
                numbers = self._with_fallback(pieces) if None in numbers else numbers
                ids += numbers
                sizes.append(len(numbers))
            found.append(
                to_list_array(sizes_to_offsets(sizes), pa.array(ids, pa.int32()))
            )
        return pa.concat_arrays(found).take(np.argsort(order))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids. Null is an empty list, and a null or foreign id is unknown."""
        numbers = ids.flatten().fill_null(self._unknown_id).to_numpy()
        numbers = np.where(
            (numbers >= 0) & (numbers < len(self._surfaces)), numbers, self._unknown_id
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(numbers)), b""
        ).to_pylist()
        margins = (
            self._margin(numbers[start:end]) for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            [_decode_utf8(text[margin:]) for text, margin in zip(texts, margins)],
            pa.string(),
        )

    def _with_fallback(self, pieces: list[str]) -> list[int]:
        """Spell unknown characters in bytes, or else give each run of them one unknown id."""
        ids: list[int] = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids

    def _margin(self, ids: np.ndarray) -> int:
        """How many spaces at the start of these pieces are no part of the text."""
        spaces = 0
        for number in ids:
            spaces += int(self._loses_mark[number])
            if not self._passed_over[number]:
                break
        return spaces


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, with U+FFFD for each stray byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", content.decode(errors="surrogateescape")
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbers and values of a protocol buffer message's fields."""
    at = 0
    while at < len(message):
        tag, at = _read_varint(message, at)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, at = _read_varint(message, at)
        else:
            size, at = (
                _read_varint(message, at)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], at)
            )
            value, at = message[at : at + size], at + size
        yield number, value


def _read_varint(message: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while message[at] & 0x80:
        value = value | (message[at] & 0x7F) << shift
        shift = shift + 7
        at = at + 1
    return value | message[at] << shift, at + 1
