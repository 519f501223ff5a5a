"""Per-line statistics of many texts at once, from their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL = range(6)
#: Class of each byte. Bytes of non-ASCII characters count as lower-case letters.
BYTE_CLASS = np.full(256, LOWER, np.uint8)
BYTE_CLASS[:128] = SYMBOL
for _from, _to, _class in (("a", "z", LOWER), ("A", "Z", UPPER), ("0", "9", DIGIT), ("\t", "\r", SPACE), (" ", " ", SPACE)):
    BYTE_CLASS[ord(_from) : ord(_to) + 1] = _class
BYTE_CLASS[[ord(c) for c in ".,;:'\"()-?"]] = MARK

FEATURES = ("log_words", "word_length", "upper", "digit", "mark", "symbol", "same_word", "few_words", "ends_sentence", "empty")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line feed, and the end of each text; nulls count as empty."""
    joined = b"".join([s + b"\n" for s in texts.cast(pa.binary()).fill_null(b"").to_pylist()])
    sizes = pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False)
    return np.frombuffer(joined, np.uint8), np.cumsum(sizes + 1)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of every line, its length in bytes, number of lines of each text)."""
    data, text_ends = text_bytes(texts)
    feeds = np.flatnonzero(data == 10)
    per_text = np.diff(np.searchsorted(feeds, text_ends), prepend=0)
    starts = np.concatenate(([0], feeds[:-1] + 1))
    kind = BYTE_CLASS[data]
    lengths = feeds - starts

    def share(k: int) -> np.ndarray:
        return np.add.reduceat((kind == k).view(np.uint8), starts, dtype=np.int64)

    counts = {k: share(k) for k in (LOWER, UPPER, DIGIT, MARK, SYMBOL)}
    visible = np.maximum(sum(counts.values()), 1)

    inside = kind != SPACE
    begins = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    words = np.diff(np.searchsorted(begins, np.append(starts, len(data))))
    same, distinct = np.zeros(len(starts)), np.zeros(len(starts))
    if len(begins):
        # A word's hash: its first eight bytes and its length, mixed; enough to tell whether words repeat.
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        ends = np.flatnonzero(inside & np.concatenate((~inside[1:], [True]))) + 1
        size = ends - begins
        hashed = size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for k in range(8):
            hashed = (hashed ^ np.where(k < size, padded[begins + k], 0).astype(np.uint64)) * np.uint64(0x100000001B3)
        line = np.repeat(np.arange(len(starts)), words)
        twice = (hashed[1:] == hashed[:-1]) & (line[1:] == line[:-1])
        same = np.bincount(line[1:][twice], minlength=len(starts))
        order = np.lexsort((hashed, line))
        new = np.concatenate(([True], (hashed[order][1:] != hashed[order][:-1]) | (line[order][1:] != line[order][:-1])))
        distinct = np.bincount(line[order][new], minlength=len(starts))
    last = data[np.maximum(feeds - 1, 0)]
    some = np.maximum(words, 1)
    found = np.column_stack((
        np.log1p(words), visible / some / 10, counts[UPPER] / visible, counts[DIGIT] / visible, counts[MARK] / visible,
        counts[SYMBOL] / visible, same / some, np.where(words > 3, 1 - distinct / some, 0) , np.isin(last, [ord(c) for c in ".?!"]) & (lengths > 0), words == 0,
    )).astype(np.float32)
    return found, lengths, per_text
