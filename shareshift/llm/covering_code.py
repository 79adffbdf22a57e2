"""Hamming codes whose codewords serve as bucket keys for 64-bit fingerprints.

The Hamming code of order ``r`` is a perfect covering code of radius 1: every word of ``2^r - 1``
bits is within Hamming distance 1 of exactly one codeword. A fingerprint is XOR-folded to that
length, which uses all of its bits and never increases the distance between two fingerprints.

XOR-folding a codeword in half gives a codeword of the next lower order, its parent (``district``).
The codewords near a given word map to about a quarter as many parents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add, xor

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftrightunsigned

COVERING_RADIUS = 1
MAX_FLIP_MASKS = 2**20


@dataclass(frozen=True)
class HammingCode:
    order: int

    def __post_init__(self) -> None:
        if not 2 <= self.order <= 6:
            raise ValueError("the order of the code must be from 2 to 6")

    @property
    def length(self) -> int:
        return 2**self.order - 1

    def fold(self, fingerprint: Column) -> Column:
        chunks = (
            shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        )
        return reduce(lambda left, right: left.bitwiseXOR(right), chunks).bitwiseAND(
            2**self.length - 1
        )

    def syndrome(self, word: Column) -> Column:
        """Return the XOR of the 1-based positions of the word's set bits, which is 0 for codewords."""
        masks = [
            sum(1 << bit for bit in range(self.length) if (bit + 1) >> parity_bit & 1)
            for parity_bit in range(self.order)
        ]
        return reduce(
            add,
            (
                bit_count(word.bitwiseAND(mask)) % 2 * 2**parity_bit
                for parity_bit, mask in enumerate(masks)
            ),
        )

    def district(self, word: Column) -> Column:
        """Fold the word in half by XORing the bits above its middle bit with those below it."""
        return self.lower_half(
            shiftrightunsigned(word, self.length // 2 + 1).bitwiseXOR(word)
        )

    def lower_half(self, word: Column) -> Column:
        """Return the bits below the middle bit.

        These uniquely identify a codeword within its parent, because codewords never differ in just one bit.
        """
        return word.bitwiseAND(2 ** (self.length // 2) - 1).cast("int")

    def steps(self, radius: int) -> pa.Table:
        """Return every flip mask (``step``) with at most ``radius`` set bits, along with its ``syndrome``.

        XORing a word with each mask that has the same syndrome gives all codewords within ``radius`` of it.
        """
        if (
            sum(math.comb(self.length, num_flips) for num_flips in range(radius + 1))
            > MAX_FLIP_MASKS
        ):
            raise ValueError(
                f"a radius of {radius} is too wide for a code of {self.length} bits"
            )
        flip_positions = [
            bits
            for num_flips in range(radius + 1)
            for bits in combinations(range(self.length), num_flips)
        ]
        return pa.table(
            {
                "syndrome": pa.array(
                    [
                        reduce(xor, (bit + 1 for bit in bits), 0)
                        for bits in flip_positions
                    ],
                    pa.int32(),
                ),
                "step": pa.array(
                    [sum(1 << bit for bit in bits) for bits in flip_positions],
                    pa.int64(),
                ),
            }
        )
