"""Generate keyed surrogates that preserve a value's entity type, gender, script and format."""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import string
from dataclasses import dataclass
from itertools import count

from forgelens.llm.entities import iban_remainder
from forgelens.llm.names import (
    GIVEN_ENDINGS,
    GIVEN_NAMES,
    KNOWN_NAMES,
    PHONEMES,
    SURNAME_ENDINGS,
    script_of,
)

# A format's value space can be exhausted, so add a character each time this many attempts collide.
ATTEMPTS_PER_LENGTH = 8

_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}


class _KeyedRandom:
    """An HMAC-based pseudorandom generator whose output is reproducible only with the key."""

    def __init__(self, key: bytes, *context: object) -> None:
        self._key = key
        self._context = "\0".join(map(str, context)).encode()
        self._blocks, self._left = count(), b""

    def choice(self, options: str | range | list):
        if not self._left:
            counter = next(self._blocks).to_bytes(8, "big")
            self._left = hmac.digest(self._key, counter + self._context, hashlib.sha512)
        random_bytes, self._left = self._left[:4], self._left[4:]
        return options[int.from_bytes(random_bytes, "big") % len(options)]

    def digits(self, length: int) -> str:
        return "".join(self.choice(string.digits) for _ in range(length))

    def like(self, value: str) -> str:
        """Replace digits with random digits, and letters with lowercase ones of the same script."""
        return "".join(map(self._like, value))

    def _like(self, character: str) -> str:
        if character.isdigit():
            return self.choice(string.digits)
        if not character.isalpha():
            return character
        script = script_of(character)
        if script in PHONEMES:
            consonants, vowels = PHONEMES[script]
            return self.choice(vowels if character in vowels else consonants)
        nearby_chars = map(
            chr, range(ord(character) & ~127, (ord(character) | 127) + 1)
        )
        return self.choice(
            [c for c in nearby_chars if c.isalpha() and script_of(c) == script]
        ).lower()[0]

    def sounds(self, letter: str, length: int) -> str:
        """Generate a pronounceable string ending in a vowel, in the script of ``letter``."""
        if (script := script_of(letter)) not in PHONEMES:
            return self.like(letter * length)
        return "".join(
            self.choice(PHONEMES[script][remaining % 2])
            for remaining in range(length, 0, -1)
        )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 when the check digit is valid."""
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _generate_card(rng: _KeyedRandom, value: str, extra_len: int) -> str:
    """Generate a card number, preserving the first digit (industry identifier) and Luhn validity."""
    body = value[0] + rng.digits(len(value) - 2 + extra_len)
    return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)


def _generate_iban(rng: _KeyedRandom, value: str, extra_len: int) -> str:
    account = rng.like(value[4:].lower()).upper() + rng.digits(extra_len)
    return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"


def _generate_phone(rng: _KeyedRandom, value: str, extra_len: int) -> str:
    """Generate a phone number, preserving the country code prefix and North American format."""
    if value[0] == "1" and len(value) == 11:
        area, exchange = (rng.choice("23456789") + rng.digits(2) for _ in range(2))
        return "1" + area + exchange + rng.digits(4 + extra_len)
    prefix_len = 1 if value[0] in "17" else 2
    return value[:prefix_len] + rng.digits(len(value) - prefix_len + extra_len)


def _generate_ssn(rng: _KeyedRandom, value: str, extra_len: int) -> str:
    area, group, serial = (rng.choice(range(1, end)) for end in (666, 100, 10000))
    return f"{area:03d}{group:02d}{serial:04d}{rng.digits(extra_len)}"


def _generate_ipv4(rng: _KeyedRandom, value: str, extra_len: int) -> str:
    """Generate an IPv4 address, preserving octet widths until that value space is exhausted."""
    octet_ranges = [
        range(1, 224) if extra_len else _OCTETS[len(octet)]
        for octet in value.split(".")
    ]
    return ".".join(str(rng.choice(options)) for options in octet_ranges) + rng.digits(
        max(extra_len - 4, 0)
    )


def _generate_ipv6(rng: _KeyedRandom, value: str, extra_len: int) -> str:
    """Generate an IPv6 address, preserving the first group (address type) and zero compression."""
    prefix, *groups = (
        ipaddress.IPv6Address(value).exploded if extra_len else value
    ).split(":")
    return ":".join(
        [prefix, *[g and f"{rng.choice(range(4096, 65536)):x}" for g in groups]]
    )


def _generate_email(rng: _KeyedRandom, value: str, extra_len: int) -> str:
    """Generate an email address, preserving punctuation and the top-level domain."""
    local_part, _, domain = value.rpartition("@")
    name, _, tld = domain.rpartition(".")
    return f"{rng.like(local_part)}{rng.digits(extra_len)}@{rng.like(name)}.{tld}"


def _generate_surname(rng: _KeyedRandom, value: str, extra_len: int) -> str:
    suffixes = [end for pair in SURNAME_ENDINGS for end in pair if value.endswith(end)]
    suffix = max(suffixes, key=len, default="")
    stem = rng.sounds(value[0], max(len(value) - len(suffix), 4) + extra_len)
    return (stem[:-1] if suffix and suffix[0] in "оеиοόάo" else stem) + suffix


def _generate_given_name(rng: _KeyedRandom, value: str, extra_len: int) -> str:
    gender, _, name = value.partition(":")
    suffix = GIVEN_ENDINGS.get(script_of(name[0]), {}).get(gender, "")
    return f"{gender}:{rng.sounds(name[0], 4 + extra_len)}{suffix}"


_GENERATORS = {
    "card": _generate_card,
    "email": _generate_email,
    "given_name": _generate_given_name,
    "iban": _generate_iban,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_ipv6,
    "phone": _generate_phone,
    "ssn": _generate_ssn,
    "surname": _generate_surname,
}


def is_known_given_name(kind: str, value: str) -> bool:
    """Return whether this is a known given name. These are permuted, so they cannot collide."""
    return kind == "given_name" and value.partition(":")[2] in KNOWN_NAMES


@dataclass(frozen=True)
class SurrogateGenerator:
    """Generates deterministic surrogates from a secret key."""

    key: bytes

    def propose(self, kind: str, value: str, attempt: int = 0) -> str:
        """Return a candidate surrogate for an entity. Increment ``attempt`` to get another."""
        if is_known_given_name(kind, value):
            gender, _, name = value.partition(":")
            candidates = [
                candidate.lower() for candidate in GIVEN_NAMES[KNOWN_NAMES[name]]
            ]
            permuted = sorted(
                candidates,
                key=lambda candidate: hmac.digest(
                    self.key, candidate.encode(), "sha256"
                ),
            )
            return f"{gender}:{permuted[permuted.index(name) - 1]}"
        rng = _KeyedRandom(self.key, kind, value, attempt)
        return _GENERATORS[kind](rng, value, attempt // ATTEMPTS_PER_LENGTH)


def match_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the case and separators of the original mention."""
    if kind in ("given_name", "surname"):
        name = surrogate.rpartition(":")[2]
        return name.upper() if original.isupper() else name.capitalize()
    if kind in ("email", "ipv4", "ipv6"):
        if len(original) != len(surrogate):
            return surrogate.upper() if original.isupper() else surrogate
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(original, surrogate)
        )
    alnum_count = sum(map(str.isalnum, original))
    is_national = kind == "phone" and alnum_count == 10 and not original.startswith("+")
    characters = iter(surrogate[is_national:])
    return "".join(next(characters) if c.isalnum() else c for c in original) + "".join(
        characters
    )
