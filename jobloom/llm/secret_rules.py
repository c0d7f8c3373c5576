"""Secret detection rules: keywords, regex patterns and checksum validators."""

import hashlib
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

# Base62 and Base58 alphabets. Base58 omits visually ambiguous characters.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


@dataclass(frozen=True)
class SecretRule:
    """A rule for detecting one kind of secret.

    ``pattern`` is tried only at offsets where one of the ASCII ``keywords`` starts. Keyword
    matching is case-insensitive and treats all hex digits as equal. A match is reported if its
    capture ``group``, the secret value, passes the ``valid`` check.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    valid: Callable[[str], bool]
    group: int = 0


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda value, digit: value * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _make_min_length_check(min_length: int) -> Callable[[str], bool]:
    return lambda secret: len(secret) >= min_length


def has_crc32(token: str) -> bool:
    """Check that a token ends in the six-digit Base62 CRC-32 of the payload after its prefix."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def passes_luhn(card: str) -> bool:
    digits = [int(character) for character in reversed(card) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_double_sha256(key: str) -> bool:
    """Check that a Base58 key ends in four bytes of its payload's double SHA-256 (Base58Check)."""
    value = _decode_base_n(key, BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


# Secrets detected by format alone: credential assignments, cloud access keys and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        _make_min_length_check(12),
        group=2,
    ),
    SecretRule(
        "access", ("AKIA",), re.compile("AKIA[A-Z0-9]+"), _make_min_length_check(18)
    ),
    SecretRule("hex", ("0" * 16,), re.compile("[0-9a-f]+"), _make_min_length_check(16)),
)

# Secrets with an embedded checksum: access tokens, payment cards and extended private wallet keys.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36}\b", re.ASCII),
        has_crc32,
    ),
    SecretRule(
        "npm", ("npm_",), re.compile(r"\bnpm_[A-Za-z0-9]{36}\b", re.ASCII), has_crc32
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        re.compile(
            r"\b(?:3[47]\d{13}|[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4})\b", re.ASCII
        ),
        passes_luhn,
    ),
    SecretRule(
        "wallet",
        ("xprv",),
        re.compile(rf"\bxprv[{BASE58}]{{107}}\b", re.ASCII),
        has_double_sha256,
    ),
)
