"""Token ids of whole texts under a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(path: str):
    """The encoder of a rank file (a base64 token and its id per line); loaded once a process."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


#: Longer texts are encoded in parts, so that one white-space-free run can't stall the encoder.
PART = 1 << 16


def encode(path: str, text: str | None) -> np.ndarray:
    """Ids of the text, special tokens' strings being ordinary text; none for null.

    The ids always decode to the text.  They may differ from those of the text encoded in one go
    in a text of over PART characters with no space after a letter for 2 * PART characters.
    """
    encoder = encoding(path)
    if not text:
        return np.zeros(0, np.uint32)
    if len(text) <= PART:
        return np.asarray(encoder.encode_ordinary(text), np.uint32)
    parts, at = [], 0
    while at < len(text):
        # Cut before a space that follows a letter: the pattern always starts a token there.
        end = at + PART
        while end < len(text) and end < at + 2 * PART and not (text[end] == " " and text[end - 1].isalpha()):
            end += 1
        parts.append(np.asarray(encoder.encode_ordinary(text[at:end]), np.uint32))
        at = end
    return np.concatenate(parts)
