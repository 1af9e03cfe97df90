"""Byte-level BPE ids of whole text columns.

The tokenizer splits a text into short pieces before it merges bytes, and the
same pieces come back all the time. So texts are split here with numpy, each
distinct piece is given to the tokenizer once, and its ids are copied to every
place where it stands. Added tokens such as <|endoftext|> part the texts and have ids
of their own. The ids equal those of encoding each text by itself.
"""

from __future__ import annotations

import functools
import json
import re
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.hashing import mixed

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CACHED_PIECES = 300_000
_PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def _char_classes() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            table[code] = _LETTER
        elif kind == "N":
            table[code] = _NUMBER
    table[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return table


def piece_starts(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the tokenizer's pieces begin: runs of letters, digits or other signs, each with one blank before it,
    English endings such as 's, and white space. ``offsets`` part the texts."""
    n = len(chars)
    kind = _char_classes()[chars]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    change = first[:-1].copy()
    change[1:] |= kind[1:] != kind[:-1]
    starts = change.copy()
    runs = np.flatnonzero(change & (kind != _SPACE) & ~first[:-1])  # runs of signs after something else in the same text
    after_space = runs[kind[runs - 1] == _SPACE]
    starts[after_space - 1] = True
    starts[after_space[chars[after_space - 1] == 32]] = False

    quotes = np.flatnonzero(starts & (chars == 39))
    following = np.full((2, len(quotes)), 0, np.uint32)
    open_text = np.ones(len(quotes), bool)
    for k in range(2):
        at = quotes + 1 + k
        open_text &= ~first[np.minimum(at, n)] & (at < n)
        following[k] = np.where(open_text, chars[np.minimum(at, n - 1)], 0)
    short = np.isin(following[0], [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (following[0] == ord(a)) & (following[1] == ord(b))
    for found, length in ((quotes[short], 2), (quotes[long], 3)):
        starts[found + 1] = False
        rest = found + length
        rest = rest[rest < n]
        starts[rest[(kind[rest] == _LETTER)]] = True
    return np.flatnonzero(starts)


def _vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The pieces of a byte-level tokenizer file, which writes each byte as a printable character, and its added tokens."""
    with open(path, encoding="utf-8") as f:
        saved = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    if any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in saved["added_tokens"]):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    added = {x["content"]: x["id"] for x in saved["added_tokens"]}
    return {bytes(byte_of[c] for c in piece): i for piece, i in saved["model"]["vocab"].items() if piece not in added}, added


class TextEncoder:
    """Encodes text columns with the tokenizer file at ``path``; remembers the pieces seen so far."""

    def __init__(self, path: str):
        import tiktoken

        ranks, self._added = _vocabulary(path)
        self._encode = tiktoken.Encoding("file", pat_str=_PIECE, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._find_added = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or "(?!)").finditer
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._place = np.zeros((0, 2), np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [[self._added[piece]] if piece in self._added else self._encode(piece) for piece in pieces]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, lengths.sum())
        place = np.stack([len(self._ids) + np.cumsum(lengths) - lengths, lengths], 1)
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known, self._place = known[order], np.concatenate([self._place, place])[order]
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids begin (with the end of the last)."""
        column = pc.fill_null(column, "")
        offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)])
        texts = column.to_pylist()
        text = "".join(texts)
        if not text:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        added = np.array([(at + m.start(), at + m.end()) for at, own in zip(offsets.tolist(), texts, strict=False) for m in self._find_added(own)], np.int64).reshape(-1, 2)
        starts = piece_starts(chars, np.concatenate([offsets, added.ravel()]))
        if len(added):  # each is one piece
            last = np.searchsorted(added[:, 0], starts) - 1  # the last one that begins before
            starts = starts[(last < 0) | (starts >= added[last, 1])]
        ends = np.append(starts[1:], len(chars))
        hashes = _piece_hashes(chars, starts, ends)
        if len(self._known) > _CACHED_PIECES:
            self._forget()
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        within = at < len(self._known)
        new[within] = self._known[at[within]] != distinct[within]
        if new.any():
            self._learn(distinct[new], [text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
        begin, length = self._place[np.searchsorted(self._known, distinct)][which].T
        before = np.cumsum(length) - length
        ids = self._ids[np.repeat(begin - before, length) + np.arange(length.sum())]
        bounds = np.append(before, len(ids))
        return ids, bounds[np.searchsorted(starts, offsets)]


def _piece_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of pieces of UTF-32 text, summed symbol by symbol with weights by their place in the piece."""
    place = np.arange(len(chars)) - np.repeat(starts, ends - starts)
    codes = mixed((chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return mixed(np.add.reduceat(codes, starts) + (ends - starts).astype(np.uint64))


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    return TextEncoder(path)
