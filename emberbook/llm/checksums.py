"""Checksum validators for publicly documented credential formats, to reject false positives."""

import hashlib
import zlib
from string import ascii_lowercase, ascii_uppercase, digits

# Encoding alphabets and the Bech32 generator coefficients (BIP 173).
BASE62 = digits + ascii_uppercase + ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check that the text after the first ``_`` is a payload plus its six-digit Base62 CRC-32."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _number(body[-6:], BASE62)


def has_base58_check(key: str) -> bool:
    """Validate Base58Check: the last four bytes must be a prefix of the payload's double SHA-256."""
    value = _number(key, BASE58)
    decoded = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_bech32_check(key: str) -> bool:
    """Validate Bech32: the polymod of the prefix and the data after the last ``1`` must be 1."""
    prefix, _, data = key.lower().rpartition("1")
    expanded_prefix = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
    ]
    checksum = 1
    for value in [*expanded_prefix, *map(BECH32.index, data)]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            checksum ^= coefficient * (high_bits >> bit & 1)
    return checksum == 1


def has_luhn_digit(number: str) -> bool:
    """Validate the Luhn (mod 10) check digit, ignoring non-digit characters."""
    values = [int(digit) for digit in reversed(number) if digit in digits]
    return (
        sum([*values[::2], *(sum(divmod(2 * value, 10)) for value in values[1::2])])
        % 10
        == 0
    )


def _number(encoded: str, alphabet: str) -> int:
    indexed_digits = enumerate(reversed(encoded))
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in indexed_digits
    )
