"""Token ids of a byte-level BPE vocabulary file, as the ``tokenizers`` library gives them.

The file is read once per Python worker. Its merges are handed to ``tiktoken``, which yields the
same ids several times faster.
"""

from __future__ import annotations

import functools
import json
import os

import tiktoken

BPE_FILE = "byte_bpe_50k.json"

#: The split that a ByteLevel pre-tokenizer applies before merging.
_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BPE_FILE)


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write each byte as a printable character; the others start at U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """The encoder of one vocabulary file."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbol = _byte_of_symbol()
    ranks = {
        bytes(symbol[c] for c in token): i
        for token, i in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        vocabulary, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special
    )


def token_ids(text: str | None, vocabulary: str) -> list[int]:
    """The ids of a text; a special token's own spelling in the text counts as that token."""
    if not text:
        return []
    enc = encoder(vocabulary)
    if any(s in text for s in enc.special_tokens_set):
        return enc.encode(text, allowed_special="all")
    return enc.encode_ordinary(text)
