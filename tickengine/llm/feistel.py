"""A keyed permutation of mixed-radix numbers, using only built-in Spark SQL functions.

Implements an alternating Feistel network; see Bellare et al., "Format-Preserving Encryption"
(2009). The digits at even indices form one half and those at odd indices the other. Each round
derives a pad from the HMAC-SHA-256 of one half and adds it digit-wise to the other. Every digit
stays below its radix, so the format is preserved without cycle walking.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
_HMAC_BLOCK_BYTES = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA-256 (RFC 2104) of a string column as lowercase hex."""
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def permute(
    digits: Column, radices: Column, tweak: Column, key: bytes, inverse: bool = False
) -> Column:
    """Apply the permutation defined by ``key`` and ``tweak``, or its inverse, to ``digits``."""

    def apply_round(state: Column, round_num: Column) -> Column:
        other_half = F.filter(state, lambda _, i: (i + round_num) % 2 == 1)
        message = F.concat_ws("|", tweak, round_num, F.array_join(other_half, ","))

        def apply_pad(digest: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                pad = F.pmod(F.xxhash64(F.concat(digest, i)), radices[i])
                shifted = F.pmod(digit - pad if inverse else digit + pad, radices[i])
                return F.when((i + round_num) % 2 == 0, shifted.cast("int")).otherwise(
                    digit
                )

            return F.transform(state, shift_digit)

        return let(hmac_sha256(key, message), apply_pad)

    rounds = sorted(range(ROUNDS), reverse=inverse)
    return F.aggregate(F.lit(rounds), digits.cast("array<int>"), apply_round)
