"""Token ids in binary files with Elias-Fano coded document boundaries.

A shard file holds the ids of its documents one after another, then the documents'
ends and ids, both coded by Elias-Fano: about two bits and the low bits of each
number instead of 64, with any boundary found by counting ones.  A footer says
where each part lies.  Shards follow each other in ascending document id, and a
small Parquet table lists them with the number of ids before each.
"""

from __future__ import annotations

import functools
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relayflow.llm.bpe import encode_with, encoder

MAGIC = b"IDSEF1"
#: Bytes of ids that are written or read at a time.
BLOCK_BYTES = 8 << 20
#: Words that the tokenizers library encodes as one text.
LINE_WORDS = 300
#: Ones between two remembered positions of the select structure.
SAMPLE = 512


@dataclass
class EliasFano:
    """An ascending sequence of numbers from 0, in near-minimal space.

    Each number's low bits are stored as they are.  Its high part is a one bit, set
    at ``high part + position`` in ``high``.
    """

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) if n else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits) & 1).astype(np.uint8)
        high = np.zeros(n + (top >> bits) + 1, np.uint8)
        high[(values >> bits) + np.arange(n)] = 1
        return cls(n, bits, np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def __post_init__(self) -> None:
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        # The byte that holds every SAMPLE-th one and the ones before it: a search starts there.
        self._byte = np.searchsorted(ones, np.arange(0, self.size, SAMPLE), side="right")
        self._before = np.r_[0, ones][self._byte]

    def __getitem__(self, i: int) -> int:
        """The ``i``-th number, by finding the ``i``-th one."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        k = i // SAMPLE
        start = int(self._byte[k])
        end = int(self._byte[k + 1]) + 1 if k + 1 < len(self._byte) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start:end], bitorder="little"))
        place = start * 8 + int(ones[i - int(self._before[k])])
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8], bitorder="little")
        low = bits[first % 8:first % 8 + self.low_bits].astype(np.int64) << np.arange(self.low_bits)
        return (place - i << self.low_bits) + int(low.sum())

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.size]
        low = np.unpackbits(self.low, count=self.size * self.low_bits, bitorder="little").reshape(self.size, self.low_bits)
        return (ones - np.arange(self.size) << self.low_bits) + (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def to_bytes(self) -> bytes:
        return struct.pack("<qqqq", self.size, self.low_bits, len(self.low), len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> EliasFano:
        size, bits, n_low, n_high = struct.unpack_from("<qqqq", raw)
        data = np.frombuffer(raw, np.uint8, offset=32)
        return cls(size, bits, data[:n_low], data[n_low:n_low + n_high])


class ShardWriter:
    """Writes one shard: ids as they come, then boundaries, document ids and footer.

    ``width`` is the bytes of a stored id: 2 if all ids of the tokenizer fit, else 4.
    """

    def __init__(self, stream, width: int = 4):
        self.stream, self.width, self.ends, self.doc_ids, self.total = stream, width, [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.stream.write(np.frombuffer(ids, "<u4").astype(f"<u{self.width}").tobytes())
        self.total += len(ids) // 4
        self.ends.append(self.total)
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        unnamed = self.doc_ids.count(None)  # they come first
        named = np.array(self.doc_ids[unnamed:], np.int64)
        first = int(named[0]) if len(named) else 0
        ends, names = EliasFano.of(self.ends).to_bytes(), EliasFano.of(named - first).to_bytes()
        self.stream.write(ends + names)
        self.stream.write(struct.pack("<qqqqqq", self.width, self.width * self.total, len(ends), len(names), unnamed, first) + MAGIC)
        self.stream.close()


class ShardReader:
    """Reads a shard's boundaries at once and its ids where they are wanted."""

    FOOTER = 48 + len(MAGIC)

    def __init__(self, file):
        self.file = file
        size = file.size()
        footer = file.read_at(self.FOOTER, size - self.FOOTER)
        if footer[48:] != MAGIC:
            raise ValueError("not a complete shard of token ids")
        self.width, n_ids, n_ends, n_names, self.unnamed, self.first = struct.unpack_from("<qqqqqq", footer)
        self.ends = EliasFano.from_bytes(file.read_at(n_ends, n_ids))
        self.names = EliasFano.from_bytes(file.read_at(n_names, n_ids + n_ends))

    def doc_ids(self) -> list[int | None]:
        return [None] * self.unnamed + (self.names.all() + self.first).tolist()

    def ids(self, i: int) -> np.ndarray:
        """The ids of the shard's ``i``-th document."""
        start = self.ends[i - 1] if i else 0
        return self._read(start, self.ends[i])

    def _read(self, start: int, end: int) -> np.ndarray:
        raw = self.file.read_at(self.width * (end - start), self.width * start)
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")

    def __iter__(self) -> Iterator[tuple[int | None, int, bytes]]:
        """``(doc_id, first position, packed ids)`` of each document, read in large blocks."""
        ends, names = self.ends.all(), self.doc_ids()
        i = 0
        while i < len(ends):
            start = int(ends[i - 1]) if i else 0
            last = max(i + 1, int(np.searchsorted(ends, start + BLOCK_BYTES // 4, side="right")))
            block = self._read(start, int(ends[last - 1])).tobytes()
            at = start
            for k in range(i, last):
                yield names[k], at, block[4 * (at - start):4 * (int(ends[k]) - start)]
                at = int(ends[k])
            i = last


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its scheme, as Spark itself resolves it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + folder[5:] if folder.startswith("file:/") and "://" not in folder else folder)


@functools.lru_cache(maxsize=1)
def encode_with_end(path: str, end_id: int):
    """A function from texts to packed ids, encoded by the tokenizers library, with ``end_id`` after each.

    A worker keeps it and the ids of ``CACHED_CHUNKS`` words at most from task to task.
    """
    tokenizer = library_tokenizer(path)

    def encode_words(words: list[str]) -> list[bytes]:
        return [ids for start in range(0, len(words), LINE_WORDS) for ids in encode_line(words[start:start + LINE_WORDS])]

    def encode_line(words: list[str]) -> list[bytes]:
        """Encode words as one text, which costs less than a text each, and cut its ids by word."""
        line = tokenizer.encode(" ".join(words), add_special_tokens=False)
        if None in line.word_ids or len(set(line.word_ids)) != len(words):  # some word is not one word to the tokenizer
            return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = (4 * np.cumsum(np.bincount(line.word_ids, minlength=len(words)))).tolist()
        ids = np.array(line.ids, "<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    end = np.array([end_id], "<u4").tobytes()
    known: dict[str, bytes] = {}
    return lambda texts: [ids + end for ids in encode_with(encoder(path).splitter, encode_words, known, texts)]


@functools.lru_cache(maxsize=2)
def library_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True  # lower-cased words may look like special tokens, which are found before
    return tokenizer


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shards: int | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``folder`` in ascending doc_id.

    Null texts are empty.  Null ids come first, rows with the same doc_id in the order
    of their texts.  Each task writes one shard under a name of its own and reports
    it, so a task that runs twice leaves a file that no list names.
    """
    spark = docs.sparkSession
    root = qualified(spark, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encode_with_end(tokenizer, end_id)
        width = 2 if max(library_tokenizer(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        store, base = filesystem(root)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        writer = None
        for batch in batches:
            writer = writer or ShardWriter(store.open_output_stream(f"{base}/{name}", compression=None), width)
            for doc_id, ids in zip(batch["doc_id"].tolist(), encode(batch["text"].tolist())):
                writer.add(None if pd.isna(doc_id) else int(doc_id), ids)
        if writer:
            writer.close()
            yield pd.DataFrame({
                "file": [name], "n_docs": [len(writer.ends)], "n_ids": [writer.total],
                "position": [TaskContext.get().partitionId()]})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    n = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text").mapInPandas(
        write, "file string, n_docs long, n_ids long, position int").checkpoint()
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    listed.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).coalesce(1).write.parquet(f"{folder}/shards")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document in a folder that ``write_ids`` wrote."""
    root = qualified(spark, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = filesystem(root)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                with store.open_input_file(f"{base}/{name}") as file:
                    rows, held = [], 0
                    for doc_id, at, ids in ShardReader(file):
                        rows.append((doc_id, start + at, len(ids) // 4, ids))
                        held += len(ids)
                        if held > BLOCK_BYTES:
                            yield frame(rows)
                            rows, held = [], 0
                    yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])
        return out.astype({"doc_id": "Int64"})

    shards = spark.read.parquet(f"{folder}/shards")
    return shards.repartition(max(shards.count(), 1), "file").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids binary")
