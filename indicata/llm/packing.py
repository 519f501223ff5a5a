"""Pack tokenised documents into fixed-length sequences with non-negative least squares.

Documents longer than a sequence are cut into full sequences and a rest. The
lengths of the rests form a histogram. Up to three lengths that fill a sequence
make a combination; non-negative least squares says how often to use each
combination so that the histogram is used up. The counts are rounded down, and
whatever they leave over is packed greedily, with cuts where a piece is longer
than the space that is left.

Every task packs its own documents in blocks of bounded size, so nothing is
shuffled and a block's histogram is all that the solver sees.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections import deque
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens that a task packs together.
BLOCK_TOKENS = 4_000_000
#: Most histogram bins of a sequence; a combination of bins wastes less than three bin widths.
BINS = 128


#: How byte-level BPE of this family splits text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str):
    """Byte-level BPE from a file of ranks, with the added tokens of the JSON file of the same name beside it."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)


#: Long runs of white space, which the splitting rule can't take in one go.
BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")


def encode(encoding, text: str) -> bytes:
    """Ids of the text as little-endian unsigned 32-bit integers; the string of an added token gives its single id."""
    ids, at, added = array("I"), 0, tuple(encoding.special_tokens_set)
    for run in BLANK.finditer(text):
        # A run is one piece, but for its last character if a word follows.
        end = run.end() - (run.end() < len(text) and not text.startswith(added, run.end()))
        ids.extend(encoding.encode(text[at : run.start()], allowed_special="all"))
        ids.extend(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    ids.extend(encoding.encode(text[at:], allowed_special="all"))
    return ids.tobytes()


@cache
def combinations(total: int) -> tuple[np.ndarray, np.ndarray]:
    """(combination, 3) bins that fill a sequence of ``total`` bins, padded with bin 0, and the Gram matrix of their count vectors."""
    found = [(total - b - c, b, c) for b in range(total // 2 + 1) for c in range(b + 1) if total - b - c >= b]
    bins = np.array(found)
    counts = np.zeros((len(bins), total + 1))
    for k in range(3):
        np.add.at(counts, (np.arange(len(bins)), bins[:, k]), 1)
    counts[:, 0] = 0
    return bins, counts


def solve_counts(histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram (active set method)."""
    _, counts = combinations(len(histogram) - 1)
    target = histogram.astype(float)
    target[0] = 0
    x, active = np.zeros(len(counts)), np.zeros(len(counts), bool)
    for _ in range(3 * BINS):
        gradient = counts @ (target - x @ counts)
        gradient[active] = 0
        best = int(gradient.argmax())
        if gradient[best] <= 1e-6 * max(1.0, target.max()):
            break
        active[best] = True
        while True:
            rows = np.flatnonzero(active)
            part = counts[rows]
            z = np.linalg.solve(part @ part.T + 1e-9 * np.eye(len(rows)), part @ target)
            if (z > 0).all():
                x[:] = 0
                x[rows] = z
                break
            old, falling = x[rows], z <= 0
            step = (old[falling] / np.maximum(old[falling] - z[falling], 1e-12)).min()
            new = np.maximum(old + step * (z - old), 0)
            new[falling & (new < 1e-9)] = 0
            x[:] = 0
            x[rows] = new
            active[rows[new == 0]] = False
            if not active.any():
                break
    return x


def plan_sequences(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, start, length) that hold every token of pieces shorter than ``window`` once."""
    width = -(-window // BINS)
    total = window // width  # where this leaves tokens over, pieces of the last bin, total + 1, fit no combination
    bins = -(-lengths // width)
    order = np.argsort(bins, kind="stable")
    stacks = np.split(order, np.searchsorted(bins[order], np.arange(1, total + 2)))
    left = np.array([len(s) for s in stacks])
    used, sequences = np.zeros(total + 2, int), []
    shapes, counts = combinations(total)
    wanted = solve_counts(np.bincount(bins, minlength=total + 2)[: total + 1])
    for k in np.argsort(-wanted, kind="stable")[: int((wanted >= 1).sum())]:
        need = counts[k].astype(int)
        own = np.flatnonzero(need)
        times = min(int(wanted[k] + 1e-6), int(((left - used)[own] // need[own]).min()))
        shape = [b for b in shapes[k] if b]
        at = used.copy()
        for _ in range(times):
            row = []
            for b in shape:
                piece = int(stacks[b][at[b]])
                at[b] += 1
                row.append((piece, 0, int(lengths[piece])))
            sequences.append(row)
        used = at
    rest = np.concatenate([s[u:] for s, u in zip(stacks, used)]).astype(int)
    rest = deque((int(p), 0, int(lengths[p])) for p in rest[np.argsort(-lengths[rest], kind="stable")] if lengths[p])
    while rest:
        row, space = [rest.popleft()], window
        space -= row[0][2]
        while space and rest:
            piece, start, length = rest.pop()
            take = min(space, length)
            row.append((piece, start, take))
            space -= take
            if take < length:
                rest.appendleft((piece, start + take, length - take))
        sequences.append(row)
    return sequences


def split_tail(row: list[tuple[int, int, int]], window: int) -> list[list[tuple[int, int, int]]]:
    """Cut one unfilled sequence into sequences whose lengths are powers of two, largest first."""
    total, row, out = sum(n for *_, n in row), deque(row), []
    while total:
        space = 1 << (total.bit_length() - 1)
        total -= space
        out.append([])
        while space:
            piece, start, length = row.popleft()
            take = min(space, length)
            out[-1].append((piece, start, take))
            space -= take
            if take < length:
                row.appendleft((piece, start + take, length - take))
    return out


SCHEMA = "doc_id long, start long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: (doc_id, start, token_ids, doc_tokens, sequence_id, offset).

    ``token_ids`` are little-endian unsigned 32-bit ids. A document is its
    tokens and ``end_id``; every id lies in exactly one piece. Pieces of a
    sequence follow each other from offset 0, and no sequence is longer than
    ``window``. A trainer pads sequences to the window. The last, unfilled
    sequence of a block is cut into lengths that are powers of two, which need
    no padding. A null or empty text gives one piece with the end id alone;
    rows that repeat an id are packed one by one; no rows give no pieces. Other
    columns of the input are not read. ``tokenizer_path`` and the JSON file
    beside it must be readable on every executor.
    """

    def pack(batches):
        from pyspark import TaskContext

        encoding, end = load_encoding(tokenizer_path), np.array([end_id], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 33
        ids, tokens, size = [], [], 0
        for batch in batches:
            for own, text in zip(batch.column(0), batch.column(1)):
                ids.append(own.as_py())
                tokens.append(encode(encoding, text.as_py() or "") + end)
                size += len(tokens[-1]) // 4
                if size >= BLOCK_TOKENS:
                    base = yield from _pack_block(ids, tokens, window, base)
                    ids, tokens, size = [], [], 0
        if ids:
            yield from _pack_block(ids, tokens, window, base)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, SCHEMA)


def _pack_block(ids: list, tokens: list[bytes], window: int, base: int):
    """Record batches of the packed pieces; returns the next free sequence id."""
    lengths = np.array([len(t) // 4 for t in tokens])
    whole = lengths // window
    sequences = plan_sequences(lengths % window, window)
    short = [k for k, row in enumerate(sequences[-1:], len(sequences) - 1) if sum(n for *_, n in row) < window]
    if short:
        sequences += split_tail(sequences.pop(), window)
    full = [[(int(p), k * window - int(whole[p]) * window, window)] for p in np.flatnonzero(whole) for k in range(whole[p])]
    rows = []
    for number, row in enumerate(full + sequences, base):
        offset = 0
        for piece, start, length in row:
            begin = int(whole[piece]) * window + start
            rows.append((ids[piece], begin, tokens[piece][4 * begin : 4 * (begin + length)], len(tokens[piece]) // 4, number, offset))
            offset += length
        if len(rows) >= 2000:
            yield _record_batch(rows)
            rows = []
    if rows:
        yield _record_batch(rows)
    return base + len(full) + len(sequences)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
