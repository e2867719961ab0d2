"""Pre-tokenization: split texts into the pieces that a byte-level tokenizer encodes independently.

The letter and number categories depend on the Unicode version. tiktoken uses Unicode 16 and the ``regex`` package a
later version, so characters added after Unicode 16 are treated as symbols to match tiktoken.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# The standard pre-tokenization pattern for byte-level vocabularies; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, sorted by code point.
_NEWER_UNICODE_CHARS = regex.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def split_texts(texts: pa.Array, pattern: regex.Pattern) -> Iterator[list[str]]:
    """Yield the list of pattern matches for each text. Texts must not be null."""
    newer_unicode_mask = pc.match_substring_regex(
        texts, _NEWER_UNICODE_CHARS.pattern
    ).to_pylist()
    for text, has_newer_unicode in zip(texts.to_pylist(), newer_unicode_mask):
        # ``findall`` is faster, but returns capture groups instead of full matches if the pattern has any.
        if has_newer_unicode or pattern.groups:
            yield [
                text[match.start() : match.end()]
                for match in pattern.finditer(
                    _NEWER_UNICODE_CHARS.sub(_REPLACEMENT_CHAR, text)
                )
            ]
        else:
            yield pattern.findall(text)
