"""Byte-level BPE inside a task: token ids of texts, and the bytes that each id stands for."""

from __future__ import annotations

import json
import os

import tiktoken
from tokenizers import Tokenizer

#: How this family of vocabularies splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_definition(name: str, tokenizer_dir: str | None = None) -> bytes:
    """A tokenizer file of ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1 itself, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """Ids of texts; ``specials`` says whether special tokens inside a text count as such."""

    def __init__(self, definition: bytes, specials: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        content = json.loads(definition)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special if specials else {})
        self.plain = Tokenizer.from_str(definition.decode())
        self.plain.encode_special_tokens = not specials
        spelled = {k: token for token, k in ranks.items()} | {k: token.encode() for token, k in special.items()}
        #: The bytes of every id.
        self.spelled = [spelled.get(k, b"") for k in range(max(spelled) + 1)]

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all") if self.fast.special_tokens_set else self.fast.encode_ordinary(text)
        except ValueError:  # blank runs of about a million characters are too long for its pattern matcher
            return self.plain.encode(text, add_special_tokens=False).ids


_tokenizers: dict[tuple[int, bool], ByteTokenizer] = {}


def byte_tokenizer(definition: bytes, specials: bool) -> ByteTokenizer:
    """This worker's tokenizer, built once and kept from task to task."""
    key = (hash(definition), specials)
    if key not in _tokenizers:
        _tokenizers[key] = ByteTokenizer(definition, specials)
    return _tokenizers[key]
