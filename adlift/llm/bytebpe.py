"""Byte-level BPE token ids from a rank file."""

from __future__ import annotations

import base64
from functools import cache

import tiktoken

#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_ranks(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, read once per process; the id after the last rank ends a text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(
        path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": max(ranks.values()) + 1}
    )
