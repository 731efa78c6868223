"""A keyed permutation over an integer range of arbitrary size."""

from hashlib import blake2b, shake_256
from math import isqrt

_ROUNDS = 10


class FeistelCycle:
    """A keyed cyclic permutation of ``range(size)``. Using a single cycle avoids fixed points.

    The order comes from a Feistel network over a square domain that covers the range, with cycle walking for
    out-of-range results (Black and Rogaway, 2002). Each combination of key and ``tweak`` gives an independent cycle.
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = isqrt(size - 1) + 1
        self._keyed = shake_256(blake2b(key).digest() + f"{size}:{tweak}".encode())

    def step(self, value: int, steps: int) -> int:
        """Return the element ``steps`` positions after ``value`` in the cycle."""
        position = self._walk(value, self._encipher)
        return self._walk((position + steps) % self._size, self._decipher)

    def _walk(self, value: int, cipher) -> int:
        value = cipher(value)
        while value >= self._size:
            value = cipher(value)
        return value

    def _encipher(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in range(_ROUNDS):
            left, right = right, (left + self._mix(round_index, right)) % self._side
        return left * self._side + right

    def _decipher(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in reversed(range(_ROUNDS)):
            left, right = (right - self._mix(round_index, left)) % self._side, left
        return left * self._side + right

    def _mix(self, round_index: int, half: int) -> int:
        state = self._keyed.copy()
        state.update(f":{round_index}:{half}".encode())
        return int.from_bytes(state.digest(self._side.bit_length() // 8 + 16))
