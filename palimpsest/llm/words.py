"""Words of a text for comparing passages."""

from __future__ import annotations

_PARTS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words in UTF-8; white space and ASCII punctuation part them."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PARTS).split()
