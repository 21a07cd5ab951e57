"""Public tokenizers, loaded once per worker from files that every executor can read."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

# How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The vocabulary's added token, which the rank file does not list.
SPECIAL = {"<|endoftext|>": 50256}
# Characters of a text that are encoded at once.
PART = 1 << 16

# The sentence-piece vocabulary writes a space as U+2581. No token of either
# kind crosses a single space between two other characters.
_GAP = re.compile("(?<=[^\\s▁]) (?=[^\\s▁])")


def vocabulary_file(name: str) -> str:
    """Path of a file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def byte_level(path: str):
    """Byte-level BPE from a file of ranks."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def sentence_piece(path: str):
    """BPE over sentence pieces from a model file."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def parts(text: str, size: int = PART) -> list[str]:
    """Cut a text into parts that encode as they do inside the whole text.

    Each part but the first begins with the space it was cut at; texts without
    such spaces stay whole.
    """
    found, start = [], 0
    while len(text) - start > size and (gap := _GAP.search(text, start + size)):
        found.append(text[start:gap.start()])
        start = gap.start()
    return [*found, text[start:]]
