"""Plain words of a text, as bytes."""

from __future__ import annotations

#: Capitals become small letters; every other ASCII character but letters and digits parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(raw: bytes | None) -> list[bytes]:
    return (raw or b"").translate(WORD_BYTES).split()
