"""Two-step token counting: split texts into pre-tokens, then count the pieces in each pre-token.

No piece crosses a pre-token boundary, so a text's token count is the sum over its pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shareshift.llm.piece_model import SentencePieceModel
from shareshift.llm.spans import SPACE, Spans, TextBuffer, is_continuation_byte

LETTER, NUMBER, SIGN, BLANK = range(4)

# English contraction suffixes that the byte-level regex splits off, including the apostrophe.
CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: text ``i`` is ``distinct`` indexed by ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class PreTokenizer(Protocol):
    def split(self, texts: pa.Array) -> PreTokens: ...

    def piece_counts(self, pre_tokens: pa.Array) -> Iterable[int]: ...


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file. They are serialized with the job, so only the driver needs the file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        """Read a ``.json`` or ``.model`` file, resolving relative paths against ``$TOKENIZER_DIR`` if it is set."""
        path = Path(os.environ.get("TOKENIZER_DIR", "."), path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers .json file nor a SentencePiece .model file"
            )
        return cls(path.suffix, path.read_bytes())

    def pre_tokenizer(self) -> PreTokenizer:
        if self.suffix == ".model":
            return _SentencePiecePreTokenizer(SentencePieceModel(self.content))
        config = json.loads(self.content)
        if any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "added tokens that depend on their neighbours are not supported"
            )
        split_config = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            split_config.get("type") == "ByteLevel"
            and split_config.get("use_regex", True)
            and not split_config["add_prefix_space"]
        )
        pre_tokenizer_cls = (
            _ByteLevelPreTokenizer
            if is_plain_byte_level and not config["normalizer"]
            else _HuggingFacePreTokenizer
        )
        longest_first = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        return pre_tokenizer_cls(Tokenizer.from_buffer(self.content), longest_first)


@dataclass
class _SentencePiecePreTokenizer:
    model: SentencePieceModel

    def split(self, texts: pa.Array) -> PreTokens:
        words = self.model.marked_words(texts)
        return PreTokens(*words.distinct(), words.offsets)

    def piece_counts(self, pre_tokens: pa.Array) -> Iterable[int]:
        return self.model.segment(pre_tokens).value_lengths().to_numpy()


class _HuggingFacePreTokenizer:
    """Splits one text at a time using the normalizer and pre-tokenizer of any ``tokenizers`` file."""

    def __init__(self, tokenizer: Tokenizer, added_tokens: list[str]) -> None:
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.model = tokenizer.model
        self.added = frozenset(added_tokens)
        self.added_pattern = f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"

    def split(self, texts: pa.Array) -> PreTokens:
        pre_token_lists = pa.array(
            [list(self._cut(text)) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        encoded = pre_token_lists.flatten().dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            pre_token_lists.offsets.to_numpy(),
        )

    def piece_counts(self, pre_tokens: pa.Array) -> Iterable[int]:
        return [
            1 if text in self.added else self._count(text)
            for text in pre_tokens.to_pylist()
        ]

    def _count(self, pre_token: str) -> int:
        return len(self.model.tokenize(pre_token))

    def _cut(self, text: str) -> Iterator[str]:
        for part in re.split(self.added_pattern, text):
            if part in self.added:
                yield part
            elif part := (
                self.normalizer.normalize_str(part) if self.normalizer else part
            ):
                yield from (
                    (pre_token for pre_token, _ in self.splitter.pre_tokenize_str(part))
                    if self.splitter
                    else [part]
                )


class _ByteLevelPreTokenizer(_HuggingFacePreTokenizer):
    """Vectorized implementation of the byte-level split regex, applied to a whole batch of texts."""

    def split(self, texts: pa.Array) -> PreTokens:
        buffer = TextBuffer.of(texts)
        boundaries = np.flatnonzero(self._cuts(buffer))
        spans = Spans(buffer, boundaries[:-1], boundaries[1:])
        return PreTokens(*spans.distinct(), spans.offsets)

    def _count(self, pre_token: str) -> int:
        return sum(
            len(self.model.tokenize(part))
            for part, _ in self.splitter.pre_tokenize_str(pre_token)
        )

    def _class_of(self, character: str) -> int:
        """Classify a character by probing the library's pre-tokenizer, whose Unicode tables may differ from Python's."""
        for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (SIGN, "!")):
            if len(self.splitter.pre_tokenize_str(example + character)) == 1:
                return char_class
        return BLANK

    def _cuts(self, buffer: TextBuffer) -> np.ndarray:
        """Return a mask of pre-token boundaries, with one entry per byte plus one for the end of the buffer."""
        data = buffer.data
        raw = buffer.data.tobytes()
        classes = buffer.classes(self._class_of)
        pattern = re.compile(self.added_pattern.encode())
        offsets = buffer.offsets.tolist()
        added_spans = [
            match.span()
            for start, end in zip(offsets, offsets[1:])
            for match in pattern.finditer(raw, start, end)
        ]
        # Hard boundaries: the regex never matches past the end of a text or into an added token.
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(added_spans, np.int64)
        ] = True

        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != SPACE)
        # Split before the last character of a whitespace run when non-whitespace follows.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~is_hard_boundary[1:-1]
        )
        while (is_continuation := is_continuation_byte(data[last_whitespace])).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        hard_boundaries = np.flatnonzero(is_hard_boundary)
        search_ends = hard_boundaries[
            np.searchsorted(hard_boundaries, apostrophes, "right")
        ]
        contractions = map(
            CONTRACTION_PATTERN.match,
            [raw] * len(apostrophes),
            apostrophes.tolist(),
            search_ends.tolist(),
        )
        for start, end in [
            *(match.span() for match in contractions if match),
            *added_spans,
        ]:
            is_boundary[start + 1 : end], is_boundary[end] = False, True
        return is_boundary
