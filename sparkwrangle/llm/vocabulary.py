"""Byte-level BPE vocabularies and their rule for cutting texts into pieces before merging."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from sparkwrangle.llm.arrays import mix, span_keys

LETTER, NUMBER, OTHER, SPACE, END, SPECIAL = range(6)
#: Code points that separate texts or stand for a special string. No valid text holds them.
_END_CODE, _SPECIAL_CODE = 0xD800, 0xD801
#: White space as Unicode defines it: first and last code point of each range.
_WHITE_SPACE = [(0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
                (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]
NONE = np.int32(2**31 - 1)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PairTable:
    """Values under pairs of small numbers, in one open-addressed table that is read for many pairs at once."""

    def __init__(self, first, second, value):
        keys = (np.asarray(first, np.uint64) << np.uint64(32)) | np.asarray(second, np.uint64)
        bits = max(8, int(len(keys) * 4).bit_length())
        self.shift = np.uint64(64 - bits)
        self.last = (1 << bits) - 1
        self.keys = np.full(1 << bits, 2**64 - 1, np.uint64)
        self.values = np.full(1 << bits, NONE, np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        value = np.asarray(value, np.int32)
        while len(left):  # of those that want the same free slot, one gets it
            free = self.keys[slot] == 2**64 - 1
            self.keys[slot[free]] = keys[left[free]]
            placed = self.keys[slot] == keys[left]
            self.values[slot[placed]] = value[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) & self.last

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The value of each pair, ``NONE`` where there is none."""
        keys = (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], NONE)
        left = np.flatnonzero((found != keys) & (found != 2**64 - 1))
        while len(left):
            slot[left] = (slot[left] + 1) & self.last
            found = self.keys[slot[left]]
            hit = found == keys[left]
            out[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (found != 2**64 - 1)]
        return out


@dataclass
class Pieces:
    """Pieces of some texts. ``special`` holds the id of a special string, else -1."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray
    key: np.ndarray
    special: np.ndarray
    first: np.ndarray


class Vocabulary:
    """Token labels, merges in rank order and special strings of a byte-level BPE file."""

    def __init__(self, content: bytes):
        model = json.loads(content)
        alphabet = byte_alphabet()
        ids = model["model"]["vocab"]
        self.byte_ids = np.array([ids[alphabet[b]] for b in range(256)], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], np.int32)
        self.right = np.array([ids[b] for _, b in pairs], np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        back = {c: b for b, c in enumerate(alphabet)}
        self.labels = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for label, i in ids.items():
            self.labels[i] = bytes(map(back.__getitem__, label)) if set(label) <= set(back) else label.encode()
        for label, i in self.special.items():
            self.labels[i] = label.encode()
        names = sorted(self.special, key=len, reverse=True)
        self._names = re.compile("|".join(map(re.escape, names))) if names else None
        self._codes = {name: chr(_SPECIAL_CODE + k) for k, name in enumerate(names)}
        self._special_ids = np.array([self.special[n] for n in names], np.int32)

    def split(self, texts: list) -> Pieces:
        """Cut texts into pieces: contractions, runs of letters, numbers or other signs with
        one blank before them, and runs of white space, whose last character stays with or
        before what follows. A missing text has none."""
        texts = [t or "" for t in texts]
        if self._names:
            texts = [self._names.sub(lambda m: self._codes[m[0]], t) if self._names.search(t) else t for t in texts]
        joined = chr(_END_CODE).join(texts) + chr(_END_CODE)
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = code_kinds()[code]
        after = np.append(kind[1:], END)
        start = np.append(True, kind[1:] != kind[:-1]) | (kind >= END)
        # The last white-space character before something else stands alone, or leads it if it is a blank.
        last = np.flatnonzero((kind == SPACE) & (after < SPACE))
        start[last] = True
        start[last[code[last] == 32] + 1] = False
        self._cut_contractions(code, kind, start)
        width = 1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
        at = np.concatenate([[0], np.cumsum(width)])
        index = np.flatnonzero(start)
        begin = at[index]
        size = np.diff(np.append(begin, at[-1]))
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        key = span_keys(data.astype(np.uint64) + np.uint64(1), begin)
        whole = kind[index] != END
        ends = np.flatnonzero(~whole)
        first = np.concatenate([[0], ends - np.arange(len(ends))])
        special = np.full(len(index), -1, np.int32)
        marks = kind[index] == SPECIAL
        if marks.any():
            special[marks] = self._special_ids[code[index[marks]] - _SPECIAL_CODE]
        return Pieces(data, begin[whole], size[whole], key[whole], special[whole], first)

    @staticmethod
    def _cut_contractions(code: np.ndarray, kind: np.ndarray, start: np.ndarray) -> None:
        """'s 't 'm 'd 're 've 'll are pieces where the apostrophe starts a piece."""
        quote = np.flatnonzero((code == 39) & start)
        quote = quote[quote + 2 < len(code)]
        one, two = code[quote + 1], code[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        for chosen, n in ((quote[short], 1), (quote[long], 2)):
            start[chosen + 1] = False
            start[chosen + 1 + n] |= kind[chosen + 1 + n] == LETTER


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


@lru_cache(1)
def code_kinds() -> np.ndarray:
    """Letter, number, white space or other for each code point."""
    names = {"L": LETTER, "N": NUMBER}
    kinds = np.array([names.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    for low, high in _WHITE_SPACE:
        kinds[low:high + 1] = SPACE
    kinds[_END_CODE] = END
    kinds[_SPECIAL_CODE:0xE000] = SPECIAL
    return kinds


class Memo:
    """Results for pieces seen before, in a table of fixed size where newer pieces replace older ones.

    Each entry is a size and, if ``width`` allows, as many values.
    """

    def __init__(self, width: int = 0, bits: int = 19, dtype=np.int32):
        self.width = width
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.size = np.zeros(1 << bits, np.int64)
        self.ids = np.zeros((1 << bits, width), dtype)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each piece is known, and its slot."""
        slot = self._slot(keys)
        return self.keys[slot] == keys, slot

    def put(self, keys: np.ndarray, size: np.ndarray, ids: np.ndarray | None = None) -> None:
        """Keep sizes and, row by row, padded values."""
        slot, which = np.unique(self._slot(keys), return_index=True)
        self.keys[slot] = keys[which]
        self.size[slot] = size[which]
        if ids is not None:
            self.ids[slot] = ids[which]
