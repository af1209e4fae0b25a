"""Token ids of whole texts by a ``tokenizers`` file, fast for word-level vocabularies.

Texts repeat most of their words. For a byte-pair vocabulary that drops white
space and ends every word with a mark, a text's ids are the ids of its words in
order. So the strings between white space are numbered, each different one is
looked up once, and the text's ids are put together from these numbers. Each worker
keeps the ids of words it has seen, without their punctuation, and asks the library
only for new ones. The memory of words is bounded. Other vocabularies go to the
library text by text.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from quarry.llm.texts import utf8

# Words in one of a worker's two memories; when the newer is full, it takes the place of the older.
MOST_WORDS = 500_000
PIECE = 1 << 22

# What a byte is: a letter a-z, the lead of a Latin-1 letter, punctuation that can start
# neither a contraction (') nor a special token (<), or anything else.
OTHER, LETTER, MARK = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz\xc3"]] = LETTER
KIND[[*b"!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"]] = MARK
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# A word or punctuation as the parts below cut them.
PLAIN = re.compile(r"[a-zß-öø-ÿ]+|[!-&(-/:;=-@\[-`{-~]+")

# The characters that stand for single bytes in a byte-level vocabulary: printable ones
# for themselves, the others from U+0100 on.
SIGNS = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SIGNS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in SIGNS)}


def word_parts(data: np.ndarray, gap: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes, and where the parts of all strings start that ``gap`` separates.

    Strings of letters with punctuation after them have two parts. All others are
    one part and keep their case: only the library knows how to cut them.
    """
    kind, lower = KIND[data], LOWER[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    letter = data[second]
    kind[second] = np.where((letter != 0x97) & (letter != 0xB7), LETTER, OTHER)  # multiplication and division signs
    lower[second] = np.where((letter < 0x9F) & (letter != 0x97), letter + 0x20, letter)
    turn = np.zeros(len(data), bool)  # punctuation right after a letter
    turn[1:] = (kind[1:] == MARK) & (kind[:-1] == LETTER)
    odd = (kind == OTHER) & ~gap
    odd[1:] |= (kind[1:] == LETTER) & (kind[:-1] == MARK)
    turn[begins] = False
    odd[begins] = kind[begins] != LETTER
    odd = np.repeat(np.logical_or.reduceat(odd, begins), np.diff(np.append(begins, len(data))))
    turn[begins[0]:] &= ~odd
    turn[begins] = True
    lower[begins[0]:] = np.where(odd, data[begins[0]:], lower[begins[0]:])
    return lower, np.flatnonzero(turn)


class Encoder:
    """Encodes texts with a vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.full = Tokenizer.from_file(path)
        spec = json.loads(self.full.to_str())
        before = spec["pre_tokenizer"] or {}
        parts = before.get("pretokenizers", [before])
        self.by_word = bool(spec["model"].get("end_of_word_suffix")) and parts[0].get("behavior") == "Removed" \
            and parts[0].get("invert") is True and parts[-1].get("type") == "ByteLevel"
        self.model = self.full.model
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, parts: list[bytes]) -> None:
        """Put the ids of new parts of strings into the memory."""
        for part in parts:
            if part in self.older:
                self.known[part] = self.older[part]
            elif PLAIN.fullmatch(text := part.decode()):
                tokens = self.model.tokenize(text if text.isascii() else part.decode("latin-1").translate(BYTE_SIGNS))
                self.known[part] = array("I", [token.id for token in tokens]).tobytes()
            else:
                self.known[part] = self.whole(text)

    def _ids_of(self, parts: list[bytes]) -> list[bytes]:
        """The ids of different parts."""
        if len(self.known) > MOST_WORDS:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, parts))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([parts[i] for i in new])
        for i in new:
            found[i] = self.known[parts[i]]
        return found

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the n + 1 bounds of the texts; null counts as empty."""
        if not self.by_word:
            found = [np.frombuffer(self.whole(text or ""), "<u4") for text in texts.to_pylist()]
            return np.concatenate([np.empty(0, "<u4"), *found]), np.cumsum([0, *map(len, found)])
        data, bounds = utf8(texts)
        gap = (data == 0x20) | (data == 0x0A)
        begins = ~gap
        begins[1:] &= gap[:-1]
        edge = bounds[bounds < len(data)]
        begins[edge] = ~gap[edge]
        begins = np.flatnonzero(begins)
        sizes, found = np.zeros(len(texts), np.int64), [np.empty(0, "<u4")]
        at = 0
        while at < len(begins):
            to = max(at + 1, int(np.searchsorted(begins, begins[at] + PIECE)))
            own = slice(begins[at], begins[to] if to < len(begins) else len(data))
            lower, start = word_parts(data[own], gap[own], begins[at:to] - begins[at])
            inside = ~gap[own]
            ends = np.append(np.cumsum(inside)[start] - 1, inside.sum()).astype(np.int64)
            parts = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(lower[inside])]) \
                .dictionary_encode()
            different, ends = parts.dictionary.buffers()[2].to_pybytes(), \
                np.frombuffer(parts.dictionary.buffers()[1], np.int64)[:len(parts.dictionary) + 1].tolist()
            different = self._ids_of(list(map(different.__getitem__, map(slice, ends, ends[1:]))))
            length = np.fromiter(map(len, different), np.int64, len(different)) // 4
            pool, first = np.frombuffer(b"".join(different), "<u4"), np.cumsum(length) - length
            part = np.asarray(parts.indices)
            count = length[part]
            found.append(pool[np.repeat(first[part] - np.cumsum(count) + count, count) + np.arange(count.sum())])
            text = np.searchsorted(bounds, start + begins[at], side="right") - 1
            sizes += np.bincount(text, weights=count, minlength=len(sizes)).astype(np.int64)
            at = to
        return np.concatenate(found), np.append(0, np.cumsum(sizes))

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        ids, bounds = self.ids(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts)
        data, ends = ids.tobytes(), (4 * bounds).tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a file, with the words it has seen in earlier tasks."""
    return Encoder(path)


def forget_words() -> None:
    """Free what earlier tasks left in this worker, for work that encodes nothing."""
    encoder.cache_clear()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    import os
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
