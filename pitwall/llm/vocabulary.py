"""Vocabularies of byte-level BPE tokenizers, read from the files that public tools write."""

from __future__ import annotations

import base64
import json

#: How these vocabularies cut a text into words before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in JSON vocabularies: Latin-1's printable ones
    for themselves, the others, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes -> id, from a rank file or a JSON tokenizer; special tokens are left out."""
    if not content.startswith(b"{"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    tokenizer = json.loads(content)
    special = {t["content"] for t in tokenizer["added_tokens"]}
    byte = _printable_bytes()
    return {bytes(byte[c] for c in token): i
            for token, i in tokenizer["model"]["vocab"].items() if token not in special}


def read_vocabulary(path: str) -> bytes:
    """The file's content: at most a few MB, so it is sent to the executors with the job."""
    with open(path, "rb") as file:
        return file.read()
