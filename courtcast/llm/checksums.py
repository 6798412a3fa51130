"""Checksum and structure validators for public credential formats, to reject false positives."""

import base64
import hashlib
import json
import string
import zlib

_BASE62 = (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
_BASE58 = _BASE62.translate(None, b"0IOl")

# Bech32 alphabet and generator coefficients (BIP 173).
_BECH32 = b"qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_valid_crc32_suffix(token: bytes) -> bool:
    """Check that the last six characters are the Base62 CRC-32 of the payload after the prefix."""
    body = token.partition(b"_")[2]
    return _decode_base_n(body[-6:], _BASE62) == zlib.crc32(body[:-6])


def is_valid_luhn(number: bytes) -> bool:
    """Validate the Luhn check digit, ignoring spaces and hyphens."""
    digits = [digit - ord("0") for digit in reversed(number.translate(None, b" -"))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_valid_base58check(key: bytes) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(key, _BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_valid_bech32(key: bytes) -> bool:
    """Validate the Bech32 checksum over the prefix and data, which the last ``1`` separates."""
    prefix, _, data = key.lower().rpartition(b"1")
    checksum = 1
    for value in (
        *(c >> 5 for c in prefix),
        0,
        *(c & 31 for c in prefix),
        *map(_BECH32.index, data),
    ):
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def has_jwt_header(token: bytes) -> bool:
    """Check that the first segment decodes to a JSON header containing ``alg``."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(b".")[0] + b"==")
        )
    except (ValueError, RecursionError):
        return False


def _decode_base_n(digits: bytes, alphabet: bytes) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value
