"""Token ids of a word-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

The vocabulary is lower case, drops white space and marks the end of every word.
Its ids are found with tiktoken, which is several times faster: the end-of-word
mark becomes a space, so a word and the space after it are one piece to merge.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# White space as Unicode defines it; str.isspace() adds four separators that are ordinary characters here.
_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \x1c\x1d\x1e\x1f"]
# English endings split off as words. Capitals never occur in lower-case text, so they can stand for them.
_ENDINGS = {"'s": " S ", "'t": " T ", "'re": " RE ", "'ve": " VE ", "'m": " M ", "'ll": " LL ", "'d": " D "}
_ENDING = regex.compile(r"(?<![^\s\p{L}\p{N}])'(?:s|t|re|ve|m|ll|d)")
_END = "</w>"


@lru_cache(maxsize=None)
def _spaced(char: str) -> str | None:
    """What replaces a character that ends a word: digits stand alone, other symbols form runs between A and B."""
    if regex.match(r"[\s\p{L}]", char):
        return None
    return f" {char} " if regex.match(r"\p{N}", char) else f"A{char}B"


def _words(text: str) -> str:
    """The text's words, each followed by a space."""
    text = unicodedata.normalize("NFC", text)
    for space in _SPACES:
        text = text.replace(space, " ")
    text = text.replace("Σ", "σ").lower()  # no special form at the end of a word
    if "'" in text:
        text = _ENDING.sub(lambda found: _ENDINGS[found[0]], text)
    for char in set(text):
        if spaced := _spaced(char):
            text = text.replace(char, spaced)
    return text.replace("BA", "").replace("A", " ").replace("B", " ") + " "


def _byte_characters() -> dict[str, bytes]:
    """The character that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): bytes([b]) for b in printable} | {chr(0x100 + i): bytes([b]) for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, as little-endian unsigned 32-bit numbers."""
    tokenizer = json.loads(definition)
    vocabulary, letters = tokenizer["model"]["vocab"], _byte_characters()
    pieces = {letter + _END: byte + b" " for letter, byte in letters.items()} | letters
    for left, right in tokenizer["model"]["merges"]:
        pieces[left + right] = pieces[left] + pieces[right]
    names = {piece: name for name, piece in pieces.items()}
    names |= {ending[1:].encode(): word + _END for word, ending in _ENDINGS.items()}
    encoding = tiktoken.Encoding("word_bpe", pat_str="[^ ]+ ", special_tokens={},
                                 mergeable_ranks={piece: rank for rank, piece in enumerate(names)})
    ids = np.array([vocabulary[name] for name in names.values()], dtype="<u4")
    special = {token["content"]: np.array([token["id"]], dtype="<u4") for token in tokenizer["added_tokens"]}
    split = re.compile("(" + "|".join(map(re.escape, special)) + ")")

    def encode(text: str) -> np.ndarray:
        parts = split.split(text) if any(token in text for token in special) else [text]
        return np.concatenate([special[part] if part in special
                               else ids[np.array(encoding.encode_ordinary(_words(part)), dtype=np.int64)]
                               for part in parts])

    return encode
