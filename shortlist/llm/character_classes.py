"""Align the ``regex`` package's letter and digit classes with tiktoken's.

Each package bundles its own Unicode version, so they classify the newest characters differently,
which would make the same split pattern produce different tokens. Before splitting, those few
characters are replaced with ASCII placeholders of the class that tiktoken assigns them.
"""

from __future__ import annotations

import functools
import re
import sys
from dataclasses import dataclass

import regex
import tiktoken

# A member of each class that no split pattern treats specially, and a character in neither class.
CLASS_PLACEHOLDERS = {r"\p{L}": "a", r"\p{N}": "1"}
OTHER_PLACEHOLDER = "!"
SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class CharacterMask:
    """Replaces the characters that ``regex`` and tiktoken classify differently.

    ``stand_ins`` maps code points to placeholders. ``suspect`` is a fast pre-check that matches any
    character at or above the lowest of those code points.
    """

    stand_ins: dict[int, str]
    suspect: re.Pattern

    def __call__(self, text: str) -> str:
        """Return a same-length string that ``regex`` splits where tiktoken splits ``text``."""
        return text.translate(self.stand_ins) if self.suspect.search(text) else text


@functools.cache
def tiktoken_mask() -> CharacterMask:
    """Build the mask by comparing both packages on every character. Takes about half a second."""
    code_points = [
        *range(SURROGATES.start),
        *range(SURROGATES.stop, sys.maxunicode + 1),
    ]
    all_chars = "".join(map(chr, code_points))
    regex_classes, tiktoken_classes = {}, {}
    for pattern, placeholder in CLASS_PLACEHOLDERS.items():
        regex_classes |= dict.fromkeys(regex.findall(pattern, all_chars), placeholder)
        tiktoken_classes |= dict.fromkeys(
            _match_with_tiktoken(pattern, all_chars), placeholder
        )
    mismatched = {char for char, _ in regex_classes.items() ^ tiktoken_classes.items()}
    lowest_mismatch = re.escape(min(mismatched, default=all_chars[-1]))
    replacements = {
        ord(char): tiktoken_classes.get(char, OTHER_PLACEHOLDER) for char in mismatched
    }
    return CharacterMask(
        replacements, re.compile(f"[{lowest_mismatch}-{all_chars[-1]}]")
    )


def _match_with_tiktoken(pattern: str, text: str) -> str:
    """Return the characters of ``text`` that tiktoken matches with ``pattern``.

    tiktoken encodes only what its pattern matches, so a single-byte vocabulary acts as a filter.
    """
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(text)).decode()
