"""Byte-pair encoding and decoding in batches.

The words of many texts lie in one flat array of symbols.  Each round looks up the
rank of every adjacent pair by binary search over the sorted keys of all merges,
and merges in each word the pair of lowest rank, until no word has a pair left.
What stands between white space is encoded once per task and its ids reused.

Tokenizer files are those of the ``tokenizers`` library with a split pattern,
byte-level symbols and word ends; ids equal that library's.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

#: Chunks of text whose ids a task keeps; the memory is emptied when it is full.
CACHED_CHUNKS = 800_000
#: Characters of text that are split into words at a time.
BLOCK_CHARS = 2_000_000
NO_MERGE = np.iinfo(np.int64).max
#: Any character outside those whose classes and forms are the same in every Unicode
#: version in use.  Texts with others are prepared by the tokenizers library, which has its own tables.
UNSETTLED = re.compile("[^\\0-\x1b\x20-\u052F\u1E00-\u1EFF\u2010-\u2027\u20AC\u3001-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]")
#: Begins a chunk that is one word, and one that is a special token; no other chunk has these characters.
WHOLE, SPECIAL = "\x1c", "\x1d"


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordSplitter:
    """Cuts texts into chunks between white space, and chunks into a tokenizer's words.

    Most chunks recur, so only new ones need the tokenizer's split pattern.
    """

    def __init__(self, settings: dict):
        kinds = [n["type"] for n in settings["normalizer"]["normalizers"]]
        split = settings["pre_tokenizer"]["pretokenizers"][0]
        if kinds != ["NFC", "Replace", "Lowercase"] or split.get("behavior") != "Removed" or not split.get("invert"):
            raise ValueError("this tokenizer prepares its texts in another way")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.pieces = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def chunks(self, text: str | None) -> list[str]:
        """A text's chunks in reading order; those that are one word begin with ``WHOLE``."""
        if not text:
            return []
        if "<|" in text and self.marks.search(text):
            parts = self.marks.split(text)
            return [c for part in parts for c in ([SPECIAL + part] if part in self.special else self.chunks(part))]
        if not UNSETTLED.search(text):
            return lower(unicodedata.normalize("NFC", text)).split()
        return [WHOLE + w for w, _ in self.pieces.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def words(self, chunk: str) -> list[str]:
        return [chunk[1:]] if chunk[0] == WHOLE else self.pattern.findall(chunk)


def lower(text: str) -> str:
    """Lower case letter by letter: a final sigma has no form of its own."""
    return text.replace("Σ", "σ").lower() if "Σ" in text else text.lower()


class BytePairEncoder:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.splitter = WordSplitter(settings)
        vocab = settings["model"]["vocab"]
        end = settings["model"]["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in settings["model"]["merges"]]
        left, right, made = (np.array([vocab[t] for t in side], np.int64) for side in (
            [a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        self.size = len(vocab)
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + end] for s in symbols], np.int64)
        self.tokens = np.full(max([*vocab.values(), *self.splitter.special.values()]) + 1, "", object)
        for token, i in {**vocab, **self.splitter.special}.items():
            self.tokens[i] = token

    def merges_at(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging the symbols at ``at`` with their right neighbours."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] * self.size + ids[after]
        found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        possible = (self.keys[found] == pair) & (word[at] == word[after]) & (after > at)
        return np.where(possible, self.ranks[found], NO_MERGE), self.made[found]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word, by merge rounds over all words at once."""
        raw = [w.encode("utf-8", "replace") for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        ids = self.inner[data]
        ids[np.cumsum(size) - 1] = self.last[data[np.cumsum(size) - 1]]
        word = np.repeat(np.arange(len(raw)), size)
        rank, made = self.merges_at(ids, word, np.arange(len(ids)))
        done_ids, done_word = [], []
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            keep = lowest < NO_MERGE
            done_ids.append(ids[~keep])
            done_word.append(word[~keep])
            # Of overlapping equal pairs (a a a), every second one merges, from the left.
            pairs = np.flatnonzero((rank == lowest) & keep)
            place = np.arange(len(pairs))
            follows = np.r_[False, np.diff(pairs) == 1][: len(pairs)]
            pairs = pairs[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            ids[pairs] = made[pairs]
            changed = np.zeros(len(ids), bool)
            changed[pairs] = True
            keep[pairs + 1] = False
            ids, word, rank, made, changed = ids[keep], word[keep], rank[keep], made[keep], changed[keep]
            changed[:-1] |= changed[1:]  # the pair before a merged one is new as well
            at = np.flatnonzero(changed)
            rank[at], made[at] = self.merges_at(ids, word, at)
        word = np.concatenate([np.zeros(0, np.int64), *done_word])
        order = np.argsort(word, kind="stable")
        flat = np.concatenate([np.zeros(0, np.int64), *done_ids])[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None], known: dict[str, bytes] | None = None) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; ``known`` as in ``encode_with``."""
        return encode_with(self.splitter, self.encode_words, {} if known is None else known, texts)

    def decode(self, ids: bytes) -> str:
        """The ids' tokens with a space between them, as a tokenizer without a decoder writes them."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


def encode_with(splitter: WordSplitter, encode_words: Callable, known: dict[str, bytes], texts: list[str | None]) -> Iterator[bytes]:
    """Encode texts by their words; ``known`` keeps the ids of words met before."""
    start = 0
    while start < len(texts):
        block, chars = [], 0
        while start < len(texts) and chars < BLOCK_CHARS:
            block.append(splitter.chunks(texts[start]))
            chars += len(texts[start] or "")
            start += 1
        if len(known) > CACHED_CHUNKS:
            known.clear()
        known.update((SPECIAL + token, np.array([i], "<u4").tobytes()) for token, i in splitter.special.items())
        new = set().union(*block).difference(known)
        mixed = [(c, splitter.words(c)) for c in new if not c.isalpha()]  # letters only are one word
        words = list({w for _, own in mixed for w in own if w not in known}.union(filter(str.isalpha, new)))
        if words:
            known.update(zip(words, encode_words(words)))
        known.update((c, b"".join([known[w] for w in own])) for c, own in mixed)
        for chunks in block:
            yield b"".join(map(known.__getitem__, chunks))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return BytePairEncoder(path)


def encode_column(path: str):
    """A column function: texts (null: empty) to their packed ``ids`` and the text that these decode to, ``decoded``."""

    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, bytes] = {}  # given up with the task, as workers live on
        for texts in batches:
            ids = list(encoder(path).encode(texts.tolist(), known))
            yield pd.DataFrame({"ids": ids, "decoded": list(map(encoder(path).decode, ids))}, dtype=object)

    return encode


def encode_documents(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids", n_ids: str = "n_tokens", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the ids of each text (packed 32-bit), their number and the text that they decode to.

    A null or empty text has no ids and decodes to an empty text.  Each row is encoded by itself, repeated
    ones alike.  ``ids, n_ids, decoded`` name the new columns; it is an error if ``docs`` has one of them.
    """
    if taken := {ids, n_ids, decoded} & set(docs.columns):
        raise ValueError(f"there is a column {', '.join(sorted(taken))} already; choose another name for the new one")
    done = docs.withColumn(ids, encode_column(path)(text))
    return done.withColumns({decoded: F.col(ids)["decoded"], ids: F.col(ids)["ids"]}).withColumn(
        n_ids, (F.octet_length(ids) / 4).cast("long")).select(*docs.columns, ids, n_ids, decoded)
