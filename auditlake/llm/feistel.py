"""A keyed permutation over an integer domain of arbitrary size (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import hmac
import math

ROUNDS = 10


def permute(
    key: bytes, tweak: str, value: int, size: int, inverse: bool = False
) -> int:
    """Permute `value` within the range [0, `size`). Each `tweak` selects its own permutation.

    A Feistel network permutes the domain rounded up to a perfect square, and is reapplied until
    the result is in range (cycle walking).
    """
    modulus = math.isqrt(size - 1) + 1
    byte_width = modulus.bit_length() // 8 + 1
    keyed_hash = hashlib.shake_256(
        hmac.digest(key, f"{size:x} {tweak}".encode(), "sha256")
    )

    def round_function(round_index: int, half: int) -> int:
        state = keyed_hash.copy()
        state.update(bytes([round_index]) + half.to_bytes(byte_width))
        return int.from_bytes(state.digest(byte_width + 16))

    while True:
        left, right = divmod(value, modulus)
        if inverse:
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        value = left * modulus + right
        if value < size:
            return value
