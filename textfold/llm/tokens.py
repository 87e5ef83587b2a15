"""Token ids of whole texts, with every distinct word encoded once per task.

A tokenizer's own ``encode`` spends most of its time on each word's bookkeeping. For
lower-casing word BPE files, whose ids are those of a text's words in turn, the words are
parted here and handed straight to the tokenizer's BPE model. Anything unusual (other
tokenizer files, special tokens written out, characters beyond Latin-1 letters) goes
through ``encode`` itself, so the ids are always the tokenizer's own.
"""

from __future__ import annotations

import json
import re

import numpy as np

# How the word BPE files split a text after lower-casing.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same on UTF-8 bytes of lower-case words whose only letters beyond ASCII are those of Latin-1.
_PLAIN = re.compile(rb"(?:[\x21-\x40\x5b-\x7e]|\xc3[\x9f-\xb6\xb8-\xbf])+")
_PARTS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z\x80-\xff]+|[0-9]|[^a-z0-9\x80-\xff]+")
# Words and word parts that a task remembers at a time.
_KNOWN = 1_000_000


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes every byte as a printable character; the others count on from 256."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = (b for b in range(256) if b not in kept)
    return {b: chr(256 + i) for i, b in enumerate(moved)}


class _Words(dict):
    """Ids of each lower-case word as bytes, found on first use."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > _KNOWN:
            self.clear()
        if not _PLAIN.fullmatch(word):
            lower = word.decode().lower().encode()
            found = self[lower] if _PLAIN.fullmatch(lower) else self.whole(word.decode())
        elif len(parts := _PARTS.findall(word)) > 1:
            found = b"".join([self[part] for part in parts])
        else:
            letters = word.decode("latin-1")
            if not word.isascii():
                letters = letters.translate(self.letters)
            found = b"".join([self.id_bytes[token.id] for token in self.tokenize(letters)])
        self[word] = found
        return found


def token_encoder(tokenizer_json: str):
    """A function from a UTF-8 text to its token ids as little-endian unsigned 32-bit integers."""
    from tokenizers import Tokenizer

    settings = json.loads(tokenizer_json)
    first = ((settings.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    words = _Words(Tokenizer.from_str(tokenizer_json))
    split_here = first.get("pattern") == {"Regex": _SPLIT}

    def encode(text: bytes) -> bytes:
        if not split_here or b"<|" in text:
            return words.whole(text.decode())
        return b"".join(map(words.__getitem__, text.lower().split()))

    return encode
