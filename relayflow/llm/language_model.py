"""Log-probabilities of texts by context mixing over their bytes.

Every byte of a text, and its end, is predicted bit by bit.  Each of the one to six bytes
before it, spaces and all, is a context that predicts a bit from the bits that followed it in
the texts learnt from.  A logistic mixer adds up the predictions, with a set of weights chosen
by how many contexts know the place (the gate), and a table corrects the mixed probability by
what followed such predictions.  For mixer and table every byte is predicted as if it alone
had not been learnt.

What a byte costs depends on it and the six before it.  So each such sequence (a gram) is
counted and priced once, in a table dealt out by the three nearest bytes: a task then holds
all that longer contexts have seen.  Prices of the most frequent grams go to every task, a
bounded table; all other grams are joined with theirs.  Plain word counts give a base to
compare with.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes before a byte that predict it: one context of each length.
REACH = 6
GATES = REACH + 1
#: Contexts up to this length are few and go to every task; longer ones stay with their nearest bytes.
NEAR = 2
#: Added to the bits seen, steps of the correction, and weight of a mixed probability against it.
UNSEEN = 0.2
STEPS = 49
TRUST = 20
#: Newton steps that fit the mixer's weights, at most, and the step that ends them.
ROUNDS = 12
SETTLED = 0.001
#: About how many grams' prices and words' counts every task holds at most.
FREQUENT_GRAMS = 2_000_000
FREQUENT_WORDS = 200_000
#: Bytes of text and different words that a task counts before it passes them on, and grams priced at a time.
COUNTED_BYTES = 20_000_000
COUNTED_WORDS = 300_000
PRICED = 100_000

END = b""
#: Stands before and after each text; UTF-8 has no such byte.
EDGE = b"\xff"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8 between ASCII white space, A-Z lower-cased, and the end."""
    return [*(text or b"").lower().split(), END]


def grams_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all bytes and ends of the texts, and where each text's begin.

    A gram has the byte lowest and the one just before it highest.
    """
    size = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    codes = np.frombuffer(EDGE * REACH + b"".join([t + EDGE * REACH for t in texts]), np.uint8).astype(np.int64)
    grams = codes[REACH:].copy()
    for k in range(1, REACH + 1):
        grams |= codes[REACH - k:-k] << 8 * (REACH + 1 - k)
    wanted = np.ones(len(grams), bool)
    ends = np.cumsum(size + REACH - 1) - REACH
    wanted[(ends[:, None] + np.arange(1, REACH)).ravel()] = False
    return grams[wanted], np.cumsum(size) - size


def seen_along(contexts: np.ndarray, codes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each row's context was followed by the first 0, 1, ... 8 bits of its byte (one row each)."""
    keys = contexts << 8 | codes
    order = np.argsort(keys)
    keys, sums = keys[order], np.r_[0, np.cumsum(times[order])]
    seen = np.empty((9, len(keys)), np.float32)
    for bits in range(9):
        begins = np.flatnonzero(np.r_[True, np.diff(keys >> (8 - bits)) != 0])
        ends = np.r_[begins[1:], len(keys)]
        seen[bits, order] = np.repeat(sums[ends] - sums[begins], ends - begins)
    return seen


class NearContexts:
    """What the short contexts have seen: ``times`` for each of ``keys`` (``NEAR`` bytes before a byte, and it)."""

    def __init__(self, keys: np.ndarray, times: np.ndarray):
        order = np.argsort(keys)
        self.keys, times = keys[order], times[order]
        self.seen = [seen_along(self.keys >> 8 * (NEAR - k + 1), self.keys & 255, times) for k in range(1, NEAR + 1)]

    def __call__(self, grams: np.ndarray) -> list[np.ndarray]:
        at = np.searchsorted(self.keys, near_keys(grams))
        return [seen[:, at] for seen in self.seen]


def near_keys(grams: np.ndarray) -> np.ndarray:
    return grams >> 8 * (REACH + 1 - NEAR) << 8 | grams & 255


def predictions(grams: np.ndarray, learnt: np.ndarray, near: NearContexts, spared: bool) -> tuple[np.ndarray, np.ndarray]:
    """Each context's log-odds for the bits that the grams' bytes have, and the gates.

    ``grams`` are all those with the same nearest bytes, each once.  If ``spared``, one
    occurrence of each gram counts as not learnt.
    """
    codes = grams & 255
    seen = near(grams) + [seen_along(grams >> 8 * (REACH + 1 - k), codes, learnt) for k in range(NEAR + 1, REACH + 1)]
    odds, gates = np.empty((REACH, 8, len(grams)), np.float32), np.zeros((8, len(grams)), np.int64)
    for k, own in enumerate(seen):
        others = own[:-1] - own[1:]
        right = np.maximum(own[1:] - 1, 0) if spared else own[1:]
        odds[k] = np.log((right + np.float32(UNSEEN)) / (others + np.float32(UNSEEN)))
        gates += right + others > 0
    return odds.reshape(REACH, -1), gates.ravel()


def mix(odds: np.ndarray, gates: np.ndarray, weights: np.ndarray) -> np.ndarray:
    mixed = np.zeros(len(gates), np.float32)
    for own, weight in zip(odds, weights.T.astype(np.float32)):
        mixed += own * weight[gates]
    return np.clip(mixed, -15, 15)


def cells(mixed: np.ndarray, gates: np.ndarray) -> np.ndarray:
    return gates * STEPS + np.clip(np.rint(mixed * 2) + STEPS // 2, 0, STEPS - 1).astype(np.int64)


def fit_sums(odds: np.ndarray, gates: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over all bits: slope and curvature of the log-likelihood by gate, then bits by predicted log-odds."""
    mixed = mix(odds, gates, weights)
    wrong = 1 / (1 + np.exp(mixed))
    slope, curve = np.zeros((GATES, REACH)), np.zeros((GATES, REACH, REACH))
    for gate in range(GATES):
        at = np.flatnonzero(gates == gate)
        own, miss, n = odds[:, at], wrong[at], times[at]
        slope[gate] = own @ (miss * n)
        curve[gate] = (own * (miss * (1 - miss) * n)) @ own.T
    return np.r_[slope.ravel(), curve.ravel(), np.bincount(cells(mixed, gates), times, GATES * STEPS)]


def bits_needed(odds: np.ndarray, gates: np.ndarray, weights: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bits that each gram's byte costs; ``right`` counts bits by gate and the log-odds predicted for them."""
    mixed = mix(odds, gates, weights)
    p, hits, misses = 1 / (1 + np.exp(-mixed.astype(float))), right[cells(mixed, gates)], right[cells(-mixed, gates)]
    p = (p + (hits + TRUST * p) / (hits + misses + TRUST)) / 2
    return -np.log2(p).reshape(8, -1).sum(axis=0)


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows anew in frames that end where the nearest bytes change."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        kept.append(batch)
        if sum(map(len, kept)) >= PRICED:
            frame = pd.concat(kept, ignore_index=True)
            heads = frame["head"].to_numpy()
            cut = int(np.searchsorted(heads, heads[-1]))
            if cut:
                yield frame.iloc[:cut]
            kept = [frame.iloc[cut:]]
    if sum(map(len, kept)):
        yield pd.concat(kept, ignore_index=True)


def count_grams(rows: DataFrame) -> DataFrame:
    """How often each gram stands in texts learnt from (``learnt``) and in others, dealt by nearest bytes and sorted."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []

        def frame() -> pd.DataFrame:
            marked = np.concatenate(waiting)
            waiting.clear()
            marked.sort()
            grams = marked >> 1
            begins = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
            times, learnt = np.diff(np.r_[begins, len(grams)]), np.add.reduceat(marked & 1, begins)
            return pd.DataFrame({"gram": grams[begins], "learnt": learnt, "others": times - learnt})

        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                grams, begins = grams_of([t or b"" for t in part["text"]])
                learnt = part["learnt"].to_numpy(np.int64)
                waiting.append(grams << 1 | np.repeat(learnt, np.diff(np.r_[begins, len(grams)])))
                if sum(map(len, waiting)) >= COUNTED_BYTES:
                    yield frame()
        if waiting:
            yield frame()

    counted = rows.select("text", "learnt").mapInPandas(count, "gram long, learnt long, others long")
    return counted.withColumn("head", F.shiftright("gram", 8 * (REACH - NEAR))).repartition("head").groupBy("head", "gram").agg(
        F.sum("learnt").alias("learnt"), F.sum("others").alias("others")).sortWithinPartitions("gram").checkpoint()


def price_grams(grams: DataFrame) -> DataFrame:
    """Fit the mixer on all grams learnt and return ``gram, learnt, others, bits`` of each gram."""
    key = F.shiftleft(F.shiftright("gram", 8 * (REACH + 1 - NEAR)), 8).bitwiseOR(F.col("gram").bitwiseAND(F.lit(255)))
    short = grams.groupBy(key.alias("key")).agg(F.sum("learnt").alias("n")).toPandas()  # one row for three bytes at most
    near = NearContexts(short["key"].to_numpy(np.int64), short["n"].to_numpy(np.int64))

    def sums(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(GATES * (REACH + REACH * REACH + STEPS))
            for frame in whole_groups(batches):
                learnt = frame["learnt"].to_numpy()
                odds, gates = predictions(frame["gram"].to_numpy(), learnt, near, spared=True)
                total += fit_sums(odds, gates, np.tile(learnt, 8).astype(np.float32), weights)
            yield pd.DataFrame({"sums": [total]})

        parts = grams.filter("learnt > 0").mapInPandas(add, "sums array<double>").toPandas()["sums"]  # one row per task
        return np.sum(np.stack(parts), axis=0) if len(parts) else np.zeros(GATES * (REACH + REACH * REACH + STEPS))

    weights = np.full((GATES, REACH), 1 / REACH)
    for _ in range(ROUNDS):
        slope, curve, right = np.split(sums(weights), np.cumsum([GATES * REACH, GATES * REACH * REACH]))
        curve = curve.reshape(GATES, REACH, REACH) + np.eye(REACH)
        step = np.linalg.solve(curve, slope.reshape(GATES, REACH, 1))[:, :, 0]
        if abs(step).max() < SETTLED:
            break
        weights = weights + step / np.maximum(abs(step).max(axis=1, keepdims=True), 1)

    def price(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches):
            odds, gates = predictions(frame["gram"].to_numpy(), frame["learnt"].to_numpy(), near, spared=False)
            yield frame[["gram", "learnt", "others"]].assign(bits=bits_needed(odds, gates, weights, right))

    return grams.mapInPandas(price, "gram long, learnt long, others long, bits double").checkpoint()


def most_frequent(counts: DataFrame, n: str, rows: int, wanted: int, *columns: str) -> tuple[pd.DataFrame, DataFrame]:
    """``columns`` of the rows above the count that about ``wanted`` of them exceed, and all other rows."""
    share = max(1 - wanted / max(rows, 1), 0.0)
    limit = counts.agg(F.percentile_approx(F.expr(n), share, 100_000)).first()[0] or 0 if share else 0
    return counts.filter(F.expr(n) > limit).select(*columns).toArrow().to_pandas(), counts.filter(F.expr(n) <= limit)


def score(docs: DataFrame, learn_from: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10-probability of every text under a model learnt from the rows where ``learn_from`` holds.

    Returns ``doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score, n_bytes,
    total_bits_per_byte``.  ``base_score`` is that of word counts with one added to each;
    ``total_bits_per_byte`` is that of all texts learnt from, or of all others, together.
    Null texts are empty: an end only.  Repeated rows are scored each time.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"),
        F.coalesce(F.expr(learn_from), F.lit(True)).alias("learnt"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def frame() -> pd.DataFrame:
            out = pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})
            counts.clear()
            return out

        for batch in batches:
            for t in batch["text"]:
                counts.update(words_of(t))
                if len(counts) > COUNTED_WORDS:
                    yield frame()
        yield frame()

    counts = rows.filter("learnt").select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    top, rare_words = most_frequent(counts, "n", distinct, FREQUENT_WORDS, "word", "n")
    top_base = np.log10((top["n"].to_numpy(dtype=float) + 1) / (total + distinct + 1))
    frequent = {bytes(w): i for i, w in enumerate(top["word"])}
    del top

    prices = price_grams(count_grams(rows))
    is_end = F.col("gram").bitwiseAND(F.lit(255)) == EDGE[0]
    grams, *sums = prices.agg(F.count("*"), *[x for c in ("learnt", "others") for x in (
        F.sum(F.col(c) * F.col("bits")), F.sum(F.when(~is_end, F.col(c))))]).first()
    per_byte = [bits / size if size else None for bits, size in (sums[:2], sums[2:])]
    top, rare_grams = most_frequent(prices.select("gram", F.col("bits").cast("float").alias("bits"), "learnt", "others"), "learnt + others", grams, FREQUENT_GRAMS, "gram", "bits")
    # Written to a file at once; a closure would be copied in memory first.
    frequent_grams = docs.sparkSession.sparkContext.broadcast((top["gram"].to_numpy(), np.r_[top["bits"].to_numpy(), np.float32(0)]))
    del top

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row of sums for each text, and a row for each of its words and grams that is not frequent."""
        priced, prices_of = pd.Index(frequent_grams.value[0]), frequent_grams.value[1]
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                texts = [t or b"" for t in part["text"]]
                keys, sizes, hits, base = [], [], [], []
                rare, times, different = [], [], []
                for t in texts:
                    words = words_of(t)
                    at = np.fromiter(map(frequent.get, words, itertools.repeat(-1)), np.int64, len(words))
                    known = at[at >= 0]
                    others = Counter([words[j] for j in np.flatnonzero(at < 0)])
                    keys.append(xxhash.xxh64_intdigest(t) - (1 << 63))
                    sizes.append(len(words))
                    hits.append(len(known))
                    base.append(top_base[known].sum())
                    rare.extend(others.keys())
                    times.extend(others.values())
                    different.append(len(others))
                grams, begins = grams_of(texts)
                at = priced.get_indexer(grams)
                bits = np.add.reduceat(prices_of[at], begins, dtype=float)
                unpriced = np.flatnonzero(at < 0)
                items = [b" " + g.to_bytes(8, "big") for g in grams[unpriced].tolist()]
                row = np.r_[np.arange(len(part)), np.repeat(np.arange(len(part)), different), np.searchsorted(begins, unpriced, "right") - 1]
                none = np.zeros(len(row) - len(part), np.int64)
                frame = pd.DataFrame({
                    "key": np.array(keys, np.int64)[row], "item": [b" %d" % key for key in keys] + rare + items,
                    "times": np.r_[np.zeros(len(part), np.int64), np.array(times, np.int64), np.ones(len(items), np.int64)],
                    "copies": np.r_[np.ones(len(part), np.int64), none], "n_tokens": np.r_[np.array(sizes, np.int64), none],
                    "n_known": np.r_[np.array(hits, np.int64), none], "n_bytes": np.r_[np.fromiter(map(len, texts), np.int64, len(part)), none],
                    "base": np.r_[base, none], "bits": np.r_[bits, none]})
                for c, kind in (("doc_id", "Int64"), ("learnt", bool)):
                    frame[c] = part[c].astype(kind).array[row]
                yield frame

    # Items of grams and sums of texts begin with a space, as no word does; then come a zero byte or a number.
    gram_item = F.unhex(F.concat(F.lit("20"), F.lpad(F.hex("gram"), 16, "0")))
    known = rare_words.select(F.col("word").alias("item"), F.col("n").alias("seen"), F.lit(None).cast("double").alias("price")).unionByName(
        rare_grams.select(gram_item.alias("item"), F.lit(None).cast("long").alias("seen"), F.col("bits").cast("double").alias("price")))
    parts = rows.mapInPandas(
        split, "doc_id long, key long, learnt boolean, item binary, times long, copies int, n_tokens long, n_known long, n_bytes long, base double, bits double")
    is_word = (F.col("times") > 0) & F.col("price").isNull()
    word_base = F.log10((F.coalesce("seen", F.lit(0)) + 1) / F.lit(float(total + distinct + 1)))
    whole = parts.join(known.hint("merge"), "item", "left").groupBy("doc_id", "key", "learnt").agg(
        *[F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_bytes")],
        F.sum(F.col("n_known") + F.when(F.col("seen") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(is_word, F.col("times") * word_base).otherwise(0.0)).alias("base"),
        F.sum(F.col("bits") + F.coalesce(F.col("times") * F.col("price"), F.lit(0.0))).alias("bits"))
    # Rows repeated exactly were added up; each gets its share again.
    n_tokens, n_known, n_bytes = ((F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known", "n_bytes"))
    return whole.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id", "learnt", n_tokens, n_known, F.lit(total).cast("long").alias("train_tokens"), (F.col("base") / F.col("copies")).alias("base_score"),
        (F.col("bits") / F.col("copies") * F.lit(-float(np.log10(2)))).alias("score"), n_bytes,
        F.when(F.col("learnt"), F.lit(per_byte[0])).otherwise(F.lit(per_byte[1])).cast("double").alias("total_bits_per_byte"))
