"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries."""

import sys
from functools import cache

import numpy as np
import regex

from windrow.llm.vocabulary import build_bpe_encoder

# The split pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# A pre-token boundary depends on at most two characters of lookahead.
_LOOKAHEAD_BYTES = 8


class PreTokenizer:
    """Splits text with ``SPLIT_PATTERN``, treating ``unsupported_chars`` as symbols."""

    def __init__(self, unsupported_chars: frozenset[str]):
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._too_new = unsupported_chars

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens that concatenate back to the original text."""
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._pattern.findall(text)
        masked = "".join("#" if char in self._too_new else char for char in text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def cut_points(self, chunk: bytes) -> np.ndarray:
        """Return byte offsets of the pre-token boundaries where a UTF-8 chunk can be split.

        The chunk may start or end mid-character. Its first three characters may be split
        incorrectly without the preceding context; later boundaries match those of the full text.
        Boundaries after whitespace are excluded because whitespace pre-tokens depend on lookahead.
        """
        aligned_chunk = chunk.lstrip(_CONTINUATION_BYTES)
        pretokens = self.split(aligned_chunk.decode(errors="ignore"))
        sizes = np.array([len(pretoken.encode()) for pretoken in pretokens], np.int64)
        end_offsets = len(chunk) - len(aligned_chunk) + np.cumsum(sizes)
        ends_in_non_space = np.array(
            [not pretoken[-1].isspace() for pretoken in pretokens], bool
        )
        return end_offsets[
            ends_in_non_space & (end_offsets <= len(chunk) - _LOOKAHEAD_BYTES)
        ]


@cache
def tiktoken_pre_tokenizer() -> PreTokenizer:
    """Build a pre-tokenizer matching tiktoken, which may lack newer Unicode letters and digits."""
    pattern = r"[\p{L}\p{N}]"
    alnum_chars = "".join(
        regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    encoder = build_bpe_encoder(
        {bytes([value]): value for value in range(256)}, pattern
    )
    supported_chars = encoder.decode(encoder.encode_ordinary(alnum_chars))
    return PreTokenizer(frozenset(alnum_chars).difference(supported_chars))
