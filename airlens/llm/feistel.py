"""Keyed permutations of finite sets: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations keyed by one secret. Set ``backwards`` to apply their inverses.

    A ``tweak`` selects one permutation from the family, so that different kinds of values are mapped independently.
    """

    secret: bytes = field(repr=False)
    backwards: bool = False

    def permute(self, number: int, domain_size: int, tweak: str) -> int:
        """Permute ``number`` within ``range(domain_size)``, cycle walking until the result is in range."""
        half_bits = max(1, math.ceil((domain_size - 1).bit_length() / 2))
        mask = 2**half_bits - 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.secret).digest() + f"{tweak}/{domain_size:x}/".encode()
        )

        def round_function(round_index: int, value: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_index}/{value:x}".encode())
            return int.from_bytes(state.digest(half_bits // 8 + 1)) & mask

        while True:
            halves = [number >> half_bits, number & mask]
            for round_index in (
                reversed(range(_ROUNDS)) if self.backwards else range(_ROUNDS)
            ):
                halves[round_index % 2] ^= round_function(
                    round_index, halves[1 - round_index % 2]
                )
            number = halves[0] << half_bits | halves[1]
            if number < domain_size:
                return number

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number. Each symbol stays in its alphabet and depends on all others."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.permute(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
