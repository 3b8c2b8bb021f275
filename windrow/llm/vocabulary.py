"""Byte-level BPE vocabularies, stored as rank files with one Base64 token and its id per line."""

import base64
import os
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import tiktoken

Ranks = Mapping[bytes, int]

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_bpe_encoder(
    ranks: Ranks, piece_pattern: str = r"(?s).+"
) -> tiktoken.Encoding:
    """Build a BPE encoder that merges within each pattern match (by default, the whole input)."""
    return tiktoken.Encoding(
        "pieces", pat_str=piece_pattern, mergeable_ranks=dict(ranks), special_tokens={}
    )


def build_token_table(ranks: Ranks) -> pa.Array:
    """Build an array of token bytes indexed by id, with nulls for unused ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
