"""Token ids of texts, as the named tokenizer file gives them.

Next to ``<name>.json``, a rank file ``<name>.tiktoken`` may hold the same vocabulary.
The library that reads it is four times as fast and gives the same ids, with two
exceptions: it takes names of special tokens for ordinary text, and very long white
space is too much for it. Such texts go through the tokenizer file itself.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: Characters of white space in a row that the rank file's library surely takes.
WHITE_SPACE = 50_000

_LONG_SPACE = re.compile(rf"\s{{{WHITE_SPACE}}}")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The tokenizer file that is used where none is named, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def load_whole(tokenizer: str) -> Tokenizer:
    """The tokenizer file itself; it takes much memory, so tasks load it only for texts that need it."""
    return Tokenizer.from_file(tokenizer)


@lru_cache(maxsize=2)
def load_encoder(tokenizer: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids, without any that mark its beginning or end."""
    ranks = os.path.splitext(tokenizer)[0] + ".tiktoken"

    def encode(text: str) -> list[int]:
        return load_whole(tokenizer).encode(text, add_special_tokens=False).ids

    if not os.path.exists(ranks):
        return encode
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary
    with open(tokenizer, encoding="utf-8") as source:
        special = [token["content"] for token in json.load(source)["added_tokens"]]

    def encode_fast(text: str) -> list[int]:
        if any(name in text for name in special) or len(text) >= WHITE_SPACE and _LONG_SPACE.search(text):
            return encode(text)
        return fast(text)

    return encode_fast
