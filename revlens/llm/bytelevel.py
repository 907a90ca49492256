"""The byte-level alphabet: one printable character for each byte.

Byte-level BPE vocabularies write bytes as characters.  Bytes that print keep
their Latin-1 character; the others take the characters from code point 256 on,
in order.
"""

from __future__ import annotations

PRINTABLE = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]


def _alphabet() -> list[str]:
    printable, spare = set(PRINTABLE), iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


CHAR_OF_BYTE = _alphabet()
BYTE_OF_CHAR = {c: b for b, c in enumerate(CHAR_OF_BYTE)}
