"""Splitting text into words inside Python workers, a few bytes operations per text."""

from __future__ import annotations

import string

#: ASCII bytes that are neither letters nor digits become spaces; A-Z becomes a-z.
_LETTERS_AND_DIGITS = bytes(
    b if b >= 0x80 or chr(b) in string.ascii_lowercase + string.digits
    else b + 32 if chr(b) in string.ascii_uppercase
    else 0x20
    for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """UTF-8 words of ASCII letters, digits and all non-ASCII characters; A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS_AND_DIGITS).split()
