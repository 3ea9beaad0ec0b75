"""Token ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cache

import tiktoken

#: The vocabulary as ranks; a token's rank is its id.
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are cut before pairs of bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same cuts for texts without two white-space characters in a row; it runs faster.
SINGLE_SPACE_PATTERN = PATTERN.replace(r"\s+(?!\S)|", "")
SPECIAL = {"<|endoftext|>": 50256}

_TWO_SPACES = re.compile(r"\s\s")


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def _encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """One pair of encoders per worker process and vocabulary file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL)
                 for name, pattern in (("any", PATTERN), ("single", SINGLE_SPACE_PATTERN)))


def encode(text: str, path: str) -> array:
    """The ids of a text as unsigned 32-bit numbers; special tokens in it keep their ids."""
    general, single = _encodings(path)
    encoding = general if _TWO_SPACES.search(text) else single
    if "<|endoftext|>" in text:
        return array("I", encoding.encode(text, allowed_special="all"))
    return array("I", encoding.encode_ordinary(text))
