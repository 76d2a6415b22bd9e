"""Cutting long texts where a cut changes nothing, so that a worker holds one part at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Letters of a text that are handled at a time.
PART_CHARS = 1_000_000


def parts(text: str, border: re.Pattern, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` letters, each but the first starting at a match of ``border``.

    Joined, the parts give the text. Where no border follows, the rest stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = border.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text
