"""Read the words of a text in parts, so that a very long one needs no list of all of them."""

from __future__ import annotations

import re
from collections.abc import Iterator

PART_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_lists(text: bytes, size: int = PART_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in lists of about ``size`` bytes. White space is
    U+0020 and U+0009 to U+000D."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + size) if at + size < len(text) else None
        to = space.start() if space else len(text)
        yield text[at:to].split()
        at = to
