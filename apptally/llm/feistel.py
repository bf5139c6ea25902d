"""Keyed permutations of integer ranges of any size, for format-preserving encryption.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). A Feistel network operates on
the two mixed-radix digits of a number and is reapplied until the result is in range (cycle walking).
"""

import hashlib
from collections.abc import Sequence
from math import isqrt, prod

_NUM_ROUNDS = 10


class FeistelPermutation:
    """A permutation of `range(size)` determined by `key` and `tweak`."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        low_radix = isqrt(size - 1) + 1
        self._radices = -(-size // low_radix), low_radix
        self._hash = hashlib.blake2b(
            f"{size:x}:{tweak}".encode(), key=hashlib.blake2b(key).digest()
        )

    def encrypt(self, number: int) -> int:
        return self._walk(number, range(_NUM_ROUNDS), 1)

    def decrypt(self, number: int) -> int:
        return self._walk(number, range(_NUM_ROUNDS)[::-1], -1)

    def _walk(self, number: int, rounds: range, sign: int) -> int:
        while True:
            halves = list(divmod(number, self._radices[1]))
            for round_index in rounds:
                side = round_index % 2
                round_hash = self._hash.copy()
                round_hash.update(f":{round_index}:{halves[1 - side]:x}".encode())
                shifted = halves[side] + sign * int.from_bytes(
                    round_hash.digest(), "little"
                )
                halves[side] = shifted % self._radices[side]
            number = halves[0] * self._radices[1] + halves[1]
            if number < self._size:
                return number


class SubstitutionCipher:
    """Maps a value to its successor in a keyed ordering of its domain (predecessor if `reverse`).

    A plain cipher can have fixed points, which would leave some values unmasked in the text.
    """

    def __init__(self, key: bytes, reverse: bool = False):
        self._key = key
        self.reverse = reverse

    def number(self, tweak: str, number: int, size: int) -> int:
        cipher = FeistelPermutation(self._key, tweak, size)
        return cipher.decrypt(
            (cipher.encrypt(number) + (-1 if self.reverse else 1)) % size
        )

    def symbols(
        self, tweak: str, symbols: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Substitute `symbols` as a single mixed-radix value, keeping each in its own alphabet."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.number(tweak, number, prod(map(len, alphabets)))
        substituted = []
        for alphabet in reversed(alphabets):
            number, digit = divmod(number, len(alphabet))
            substituted.append(alphabet[digit])
        return substituted[::-1]
