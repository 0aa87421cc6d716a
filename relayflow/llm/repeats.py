"""Removal of word sequences that occur earlier in the corpus.

A count-min sketch says which windows of words may be repeated, so that only those are
compared exactly.  Documents are dealt into chunks of bounded size:

1. each chunk hashes its windows into cells and sends its counts, as sorted lists of
   cells, to the blocks of the sketch that hold them;
2. each block merges the lists and answers every chunk with its cells that hold two or
   more windows.  A repeated window always has such a cell;
3. each chunk sends the full keys of its windows in these cells, once each, with the
   first document that has them;
4. equal keys meet, and every chunk but the one with the first occurrence learns that
   its windows are repeats;
5. each chunk removes the words of these windows, and of those that it has earlier itself.

A chunk names each cell at most twice and each window once, so a sequence that occurs in
very many documents makes no large group.  Nothing is sent to the driver or to all machines.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayflow.llm.hashing import SliceHasher, scramble
from relayflow.llm.similarity import WORD_HASHES

#: Bytes of text in a chunk.
CHUNK_BYTES = 8 << 20
CELL_BITS = np.uint64(32)
NO_ID = np.iinfo(np.int64).max
KEY = np.dtype([("low", "<u8"), ("high", "<u8"), ("doc", "<i8")])

ASKED = "block int, chunk int, cells binary"
ANSWERED = "chunk int, cells binary"
CUT = "doc long, has_id boolean, n_words long, n_removed long, kept_text string"


class Windows:
    """All windows of ``size`` words in some texts, in reading order."""

    def __init__(self, texts: pd.Series, size: int):
        self.size = size
        self.words = [t.encode().split() for t in texts]
        lengths = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.ends = np.cumsum(lengths)
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *map(WORD_HASHES.of, self.words)])
        owner = np.repeat(np.arange(len(lengths)), np.maximum(lengths - size + 1, 0))
        before = np.cumsum(np.maximum(lengths - size + 1, 0)) - np.maximum(lengths - size + 1, 0)
        self.owner = owner
        self.starts = np.arange(len(owner)) - before[owner] + (self.ends - lengths)[owner]
        self.low = SliceHasher(self.hashes)(self.starts, self.starts + size)

    def cells(self, blocks: int) -> np.ndarray:
        """Each window's cell: its block in the upper half, its place there in the lower."""
        cell = self.low & np.uint64(0xFFFFFFFF)
        return ((self.low >> CELL_BITS) % np.uint64(blocks) << CELL_BITS) | cell

    def high(self, at: np.ndarray) -> np.ndarray:
        """A second hash of some windows, independent of the first."""
        return SliceHasher(scramble(self.hashes))(self.starts[at], self.starts[at] + self.size)


def in_order(docs: pd.DataFrame) -> pd.DataFrame:
    return docs.sort_values(["doc", "mark"], kind="stable")


def contains(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted ``wanted``."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def runs(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns begins a new value."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def among(low: np.ndarray, high: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which pairs of hashes are rows of ``keys``, sorted by their first column."""
    found, place = np.zeros(len(low), bool), np.searchsorted(keys[:, 0], low)
    starts = np.flatnonzero(runs(keys[:, 0]))
    for _ in range(np.diff([*starts, len(keys)]).max()):  # more than one only if different windows share a hash
        at = np.minimum(place, len(keys) - 1)
        found |= (keys[at, 0] == low) & (keys[at, 1] == high)
        place = place + 1
    return found


def pack(rows: np.ndarray) -> bytes:
    """Rows as bytes, all first bytes first, then all second ones: this way they compress well."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1).T.tobytes()


def unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def by_block(chunk: int, blocks: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
    """One packed row for each block, from rows sorted by block."""
    starts = np.flatnonzero(runs(blocks))
    packed = [pack(rows[a:b]) for a, b in zip(starts, [*starts[1:], len(rows)])]
    return pd.DataFrame({"block": blocks[starts].astype(np.int32), "chunk": np.int32(chunk), "cells": packed})


def count_cells(size: int, blocks: int):
    """A chunk's part of the sketch: every cell once, or twice if it holds more than one window."""
    def count(docs: pd.DataFrame) -> pd.DataFrame:
        cells = np.sort(Windows(docs["text"], size).cells(blocks))
        third = np.zeros(len(cells), bool)
        third[2:] = cells[2:] == cells[:-2]
        cells = cells[~third]
        gaps = np.diff(cells.astype("<u4"), prepend=np.uint32(0))  # sums of gaps give the cells back, modulo 2**32
        first = runs(cells >> CELL_BITS)
        gaps[first] = cells[first].astype("<u4")
        return by_block(docs["chunk"].iloc[0], cells >> CELL_BITS, gaps)

    return count


def repeated_cells(asked: pd.DataFrame) -> pd.DataFrame:
    """Merge a block of the sketch and answer each chunk with its cells counted more than once."""
    lists = [np.cumsum(unpack(c, "<u4"), dtype="<u4") for c in asked["cells"]]
    cells, counts = np.unique(np.concatenate(lists), return_counts=True)
    repeated, block = cells[counts > 1], np.uint64(asked["block"].iloc[0]) << CELL_BITS
    own = [np.unique(c[contains(c, repeated)]).astype("<u8") | block for c in lists]
    answers = pd.DataFrame({"chunk": asked["chunk"], "cells": [c.tobytes() for c in own]})
    return answers[[len(c) > 0 for c in own]]


def first_keys(size: int, blocks: int):
    """The full keys of a chunk's windows that may be repeated, each with its first document."""
    def keys(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(docs) or not len(answers):
            return pd.DataFrame(columns=["block", "chunk", "cells"], dtype=object)
        docs = in_order(docs)
        windows = Windows(docs["text"], size)
        repeated = np.sort(np.frombuffer(b"".join(answers["cells"]), "<u8"))
        at = np.flatnonzero(contains(windows.cells(blocks), repeated))
        rows = np.empty(len(at), KEY)
        rows["low"], rows["high"] = windows.low[at], windows.high(at)
        rows["doc"] = docs["doc"].to_numpy()[windows.owner[at]]
        block = (rows["low"] >> CELL_BITS) % np.uint64(blocks)
        order = np.lexsort((rows["high"], rows["low"], block))  # stable: the first document leads
        rows, block = rows[order], block[order]
        first = runs(rows["low"], rows["high"])
        return by_block(docs["chunk"].iloc[0], block[first], rows[first])

    return keys


def repeats_elsewhere(asked: pd.DataFrame) -> pd.DataFrame:
    """Group equal keys and tell each chunk which of its windows another chunk has first."""
    rows = np.concatenate([unpack(c, KEY) for c in asked["cells"]])
    chunk = np.repeat(asked["chunk"].to_numpy(), asked["cells"].map(len).to_numpy() // KEY.itemsize)
    order = np.lexsort((chunk, rows["doc"], rows["high"], rows["low"]))
    rows, chunk = rows[order], chunk[order]
    later = ~runs(rows["low"], rows["high"])
    rows, chunk = rows[later], chunk[later]
    order = np.argsort(chunk, kind="stable")
    keys, chunk = np.stack([rows["low"], rows["high"]], axis=1)[order], chunk[order]
    starts = np.flatnonzero(runs(chunk))
    packed = [keys[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(keys)])]
    return pd.DataFrame({"chunk": chunk[starts], "cells": packed})


def cut_repeats(size: int):
    """Remove the words of a chunk's repeated windows."""
    def cut(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        docs = in_order(docs)
        windows = Windows(docs["text"], size)
        everything = np.arange(len(windows.low))
        high = windows.high(everything)
        order = np.lexsort((high, windows.low))
        low, high = windows.low[order], high[order]
        new = runs(low, high)
        # Rows repeated under one id are one document: the same place in the same text is no repeat.
        identity = docs.groupby(["doc", "mark"], sort=False).ngroup().to_numpy()[windows.owner]
        offset = windows.starts - np.r_[0, windows.ends[:-1]][windows.owner] if len(everything) else windows.starts
        lead = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(everything) else order
        repeated = (identity[order] != identity[lead]) | (offset[order] != offset[lead])
        if len(answers):
            keys = np.frombuffer(b"".join(answers["cells"]), "<u8").reshape(-1, 2)
            repeated |= among(low, high, keys[np.argsort(keys[:, 0], kind="stable")])
        starts = windows.starts[order[repeated]]
        change = np.bincount(starts, minlength=len(windows.hashes) + size + 1) - np.bincount(starts + size, minlength=len(windows.hashes) + size + 1)
        keep = np.cumsum(change)[: len(windows.hashes)] == 0
        rows, start = [], 0
        for words, end in zip(windows.words, windows.ends.tolist()):
            own = keep[start:end]
            kept = words if own.all() else list(compress(words, own.tolist()))
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            start = end
        done = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])
        return pd.concat([docs[["doc", "has_id"]].reset_index(drop=True), done], axis=1)

    return cut


def remove_repeats(docs: DataFrame, words: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words that lie in a window of ``words`` words seen earlier.

    Earlier means in a document with a smaller id or before in the same one; windows are judged
    on the texts as given.  Returns ``doc_id, n_words, n_removed, kept_text`` for each row.
    Words stand between ASCII white space and are compared exactly; kept words are joined by one
    space.  Null texts are empty.  Null ids come after all others and equal ids are ordered by
    hashes of their texts; a row repeated with the same id and text is treated like the first.
    """
    marked = docs.select(
        F.coalesce(F.col(doc_id), F.lit(int(NO_ID))).cast("long").alias("doc"), F.col(doc_id).isNotNull().alias("has_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    size = marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(least, size // CHUNK_BYTES + 1)
    texts = marked.withColumn("chunk", F.pmod(F.xxhash64("doc", "mark"), F.lit(n)).cast("int"))
    chunks = texts.groupBy("chunk")
    cells = chunks.applyInPandas(count_cells(words, n), ASKED).groupBy("block").applyInPandas(repeated_cells, ANSWERED)
    keys = chunks.cogroup(cells.groupBy("chunk")).applyInPandas(first_keys(words, n), ASKED)
    repeats = keys.groupBy("block").applyInPandas(repeats_elsewhere, ANSWERED)
    done = chunks.cogroup(repeats.groupBy("chunk")).applyInPandas(cut_repeats(words), CUT)
    return done.select(F.when(F.col("has_id"), F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept_text")
