"""Keyed pseudorandom permutations over arbitrary integer ranges."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network with cycle walking (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).

    Set ``inverse`` to decrypt. Each combination of ``tweak`` and domain size selects an independent permutation.
    """

    key: bytes
    inverse: bool = False

    def permute(
        self,
        value: int,
        size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] | None = None,
    ) -> int:
        """Map ``value`` to its image under a permutation of ``range(size)``.

        If ``is_allowed`` is given, the domain is restricted to the values it accepts, which must include ``value``.
        """
        left_modulus = isqrt(size - 1) + 1
        moduli = (left_modulus, -(-size // left_modulus))
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}|{size:x}|".encode()
        )
        rounds, sign = (
            (range(_ROUNDS)[::-1], -1) if self.inverse else (range(_ROUNDS), 1)
        )
        while True:
            halves = list(divmod(value, moduli[1]))
            for round_index in rounds:
                side = round_index % 2
                round_hash = keyed_hash.copy()
                round_hash.update(f"{round_index}|{halves[1 - side]:x}".encode())
                offset = int.from_bytes(
                    round_hash.digest(left_modulus.bit_length() // 8 + 16), "big"
                )
                halves[side] = (halves[side] + sign * offset) % moduli[side]
            value = halves[0] * moduli[1] + halves[1]
            if value < size and (is_allowed is None or is_allowed(value)):
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as a single mixed-radix number, keeping each symbol within its own alphabet."""
        value, size = 0, 1
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
            size = size * len(alphabet)
        value = self.permute(value, size, tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
