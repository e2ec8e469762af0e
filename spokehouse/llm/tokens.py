"""Byte-level BPE vocabularies, read once and sent to every task."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

import regex
import tiktoken

#: What a byte-level vocabulary never merges across: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(PATTERN)
#: White space next to a space, or a space at the end: there, matches depend on what surrounds them.
_RUN = re.compile(r" (?:\s|$)|[^\S ] ")

#: White space that the library is not trusted to split, in characters.
LONG_SPACE = 50_000
_LONG_SPACE = regex.compile(rf"\s{{{LONG_SPACE}}}")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file; the folder defaults to the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=4)
def token_bytes(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes to ids, from lines of base64 bytes and id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


@functools.lru_cache(maxsize=4)
def text_encoder(rank_file: bytes) -> tiktoken.Encoding:
    """Encodes whole texts; no string is special."""
    return tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=token_bytes(rank_file), special_tokens={})


@functools.lru_cache(maxsize=4)
def word_encoder(rank_file: bytes) -> tiktoken.Encoding:
    """Encodes one match of the split pattern, whatever its characters."""
    return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=token_bytes(rank_file), special_tokens={})


def ordinary_encoder(rank_file: bytes) -> Callable[[str], list[int]]:
    """Encodes whole texts of any content.

    The library can't split very long white space, so texts that have some are split here.
    """
    whole, words = text_encoder(rank_file).encode_ordinary, word_encoder(rank_file).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) > LONG_SPACE and _LONG_SPACE.search(text):
            return [i for word in split(text) for i in words(word)]
        return whole(text)

    return encode


def split(text: str) -> list[str]:
    """The matches of PATTERN; together they are the text."""
    return _SPLIT.findall(text)


def units(text: str) -> list[str | tuple[str]]:
    """Parts of a text that the pattern splits independently, so that repeated parts need one split.

    A part has a space before it that isn't listed; a part in a tuple has none.
    No match of PATTERN crosses the start of a lone space.
    """
    if _RUN.search(text):
        return [(text,)]
    parts = text.split(" ")
    parts[0] = parts[0],
    return parts


def split_unit(unit: str | tuple[str]) -> list[str]:
    """The matches in one of ``units``."""
    return split(unit[0] if isinstance(unit, tuple) else " " + unit)
