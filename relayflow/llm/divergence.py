"""How far the sources of each language differ in their use of frequent terms.

A first pass counts exactly in how many documents each term occurs and keeps the
frequent ones.  These are dealt into shards, and each shard gets a minimal perfect hash.
The second pass has the hashes of all shards, looks up each term, checks it
against the one stored at its place, and adds to an array of counts for the source.
The hashes are sent to all machines in rounds of at most ``ROUND_TERMS`` terms each, so what a
machine holds is bounded however many terms are kept.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayflow.llm import perfect_hash

#: For each byte of a text the one it counts as: letters and bytes of non-ASCII characters stay, A-Z in lower case.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Different terms of a task that are counted before they are passed on.
PENDING_TERMS = 500_000
SHARD_TERMS = 4096
#: Most terms whose perfect hashes are sent to all machines at once, about 60 MB.
ROUND_TERMS = 1_000_000
#: Most places that a task counts at once, over all sources.
PENDING_PLACES = 8_000_000
#: Terms that are compared at a time when sources are.
SLICE = 256
SHARES = 1_000_000_000
PRIOR = 5
TOP = 50

COUNTS = "lang string, source string, shard int, place int, n long"
SHARD = "lang string, shard int, size long, numbers binary, terms array<string>"
GAPS = "lang string, shard int, place int, source string, other string, value long"


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(LETTERS).split()


def count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of the documents of each language that have a term."""
    counts: defaultdict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            counts[lang].update(set(terms_of(text)))
            if len(counts[lang]) > PENDING_TERMS or len(counts) > PENDING_TERMS:
                yield from document_counts(counts)
                counts.clear()
    yield from document_counts(counts)


def document_counts(counts: dict[str, Counter]) -> Iterator[pd.DataFrame]:
    for lang, own in counts.items():
        if own:
            yield pd.DataFrame({"lang": lang, "term": [t.decode() for t in own], "n": np.fromiter(own.values(), np.int64, len(own))})


def frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """``lang, term`` of the terms that at least ``min_documents`` documents of the language have."""
    partial = texts.select("lang", "text").mapInPandas(count_documents, "lang string, term string, n long")
    return partial.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_documents).select("lang", "term")


def term_keys(terms: list[bytes]) -> np.ndarray:
    """The terms' hashes, equal to those of Spark's ``xxhash64``."""
    return np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms))


def hash_shard(terms: pd.DataFrame) -> pd.DataFrame:
    """The perfect hash of a shard and its terms in the order of their places."""
    keys = term_keys([t.encode() for t in terms["term"]])
    numbers = perfect_hash.build(keys)
    place = perfect_hash.places(keys, numbers[(keys % np.uint64(len(numbers))).astype(np.int64)], len(keys))
    ordered = np.empty(len(keys), object)
    ordered[place] = terms["term"].to_numpy()
    row = (terms["lang"].iloc[0], terms["shard"].iloc[0], len(keys), numbers.tobytes(), ordered)
    return pd.DataFrame([row], columns=["lang", "shard", "size", "numbers", "terms"])


class TermPlaces:
    """The perfect hashes of some shards of one language, side by side."""

    def __init__(self, n_shards: int, shards: list):
        self.n_shards = n_shards
        self.sizes, self.first_place, self.first_number = (np.zeros(n_shards, np.int64) for _ in range(3))
        self.terms: list[bytes] = []
        numbers: list[np.ndarray] = []
        at = 0
        for shard in shards:
            own = np.frombuffer(shard["numbers"], np.int64)
            self.sizes[shard["shard"]], self.first_place[shard["shard"]], self.first_number[shard["shard"]] = shard["size"], len(self.terms), at
            self.terms += [t.encode() for t in shard["terms"]]
            numbers.append(own)
            at += len(own)
        self.numbers = np.concatenate(numbers)
        self.shards = np.repeat([s["shard"] for s in shards], [s["size"] for s in shards])

    def find(self, terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms are stored, and their places."""
        keys = term_keys(terms)
        shard = shard_of(keys, self.n_shards)
        at = np.flatnonzero(self.sizes[shard])
        keys, shard = keys[at], shard[at]
        bucket = (keys % perfect_hash.n_buckets(self.sizes[shard]).astype(np.uint64)).astype(np.int64)
        numbers = self.numbers[self.first_number[shard] + bucket]
        place = self.first_place[shard] + perfect_hash.places(keys, numbers, self.sizes[shard])
        same = np.fromiter((self.terms[p] == terms[i] for p, i in zip(place.tolist(), at.tolist())), bool, len(at))
        return at[same], place[same]


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each hash, as ``audit_sources`` deals them."""
    return ((keys >> np.uint64(40)) % np.uint64(n_shards)).astype(np.int64)


def recount(places):
    """Count the stored terms of each source in one pass; ``places`` is a broadcast of ``TermPlaces`` by language."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[str, str], np.ndarray] = {}
        pending = 0
        for batch in batches:
            for (lang, source), texts in batch.groupby(["lang", "source"])["text"]:
                known = places.value.get(lang)
                if known is None:
                    continue
                counts: Counter = Counter()
                for text in texts:
                    counts.update(terms_of(text))
                if (lang, source) not in totals:
                    pending += len(known.terms)
                    totals[lang, source] = np.zeros(len(known.terms), np.int64)
                at, place = known.find(list(counts))
                totals[lang, source][place] += np.fromiter(counts.values(), np.int64, len(counts))[at]
            if pending > PENDING_PLACES:
                yield from source_counts(totals, places.value)
                totals, pending = {}, 0
        yield from source_counts(totals, places.value)

    return count


def source_counts(totals: dict, places: dict[str, TermPlaces]) -> Iterator[pd.DataFrame]:
    for (lang, source), counts in totals.items():
        at, known = np.flatnonzero(counts), places[lang]
        shard = known.shards[at]
        yield pd.DataFrame({"lang": lang, "source": source, "shard": shard, "place": at - known.first_place[shard], "n": counts[at]})


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SHARES * (count + PRIOR) / total) by long division, as the product may not fit into 64 bits."""
    rest, share = counts + PRIOR, np.zeros(np.broadcast(counts, total).shape, np.int64)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digit
    return share + 1


def compare_sources(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """What one shard's terms add to the distance of each two sources, and each source's most distinctive terms.

    ``groups`` has every source of the language with its total, and the language itself as a null source.
    """
    groups = groups.sort_values("source", na_position="last")
    sources, size = groups["source"].tolist()[:-1], int(groups["size"].iloc[0])
    row = {source: i for i, source in enumerate(sources)}
    table = np.zeros((len(groups), size), np.int64)
    table[counts["source"].map(row).to_numpy(np.int64), counts["place"].to_numpy(np.int64)] = counts["n"]
    table[-1] = table.sum(axis=0)
    share = shares(table, groups["total"].to_numpy()[:, None])
    found: list[tuple] = []
    for a, source in enumerate(sources):
        gaps = np.zeros(len(sources) - a - 1, np.int64)
        for start in range(0, size, SLICE):
            part = slice(start, start + SLICE)
            gaps += np.abs(share[a + 1:-1, part] - share[a, part]).sum(axis=1)
        found += [(None, source, other, gap) for other, gap in zip(sources[a + 1:], gaps.tolist())]
        excess = np.where(table[a] > 0, share[a] - share[-1], 0)
        least = max(1, np.sort(excess)[-TOP:].min(initial=np.iinfo(np.int64).max)) if size else 1  # all that tie with the last one stay
        found += [(place, source, None, excess[place]) for place in np.flatnonzero(excess >= least).tolist()]
    out = pd.DataFrame(found, columns=["place", "source", "other", "value"]).astype({"place": "Int32"})
    out.insert(0, "shard", groups["shard"].iloc[0])
    out.insert(0, "lang", groups["lang"].iloc[0])
    return out


def audit_sources(docs: DataFrame, min_documents: int = 30) -> DataFrame:
    """Rank, for each source of a language, the other sources by distance and its own terms by excess.

    Returns ``lang, source, part, item, value, rank``.  With ``part = 'pair'`` the item is another
    source and the value the summed difference of all kept terms' shares; with ``part = 'term'`` it is
    one of the ``TOP`` terms whose share exceeds the language's most.  Shares are smoothed billionths.
    ``docs`` has ``text, lang, source``, null counting as empty, and its other columns are ignored.
    Sources without terms are compared too, repeated rows count each time, an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = frequent_terms(texts, min_documents).checkpoint()
    n_shards = kept.count() // SHARD_TERMS + 1
    shard = (F.shiftrightunsigned(F.xxhash64("term"), 40) % n_shards).cast("int")
    hashed = kept.withColumn("shard", shard).groupBy("lang", "shard").applyInPandas(hash_shard, SHARD).checkpoint()
    counts = count_terms(texts, hashed, n_shards)
    groups = with_totals(texts, counts, hashed)
    gaps = counts.groupBy("lang", "shard").cogroup(groups.groupBy("lang", "shard")).applyInPandas(compare_sources, GAPS).checkpoint()

    distance = gaps.filter("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    ends = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    pairs = distance.select("lang", ends.alias("end"), "value").select("lang", "end.source", F.lit("pair").alias("part"), "end.item", "value")
    names = hashed.select("lang", "shard", F.posexplode("terms").alias("place", "item"))
    terms = gaps.filter("place is not null").join(names, ["lang", "shard", "place"]).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.unionByName(terms).withColumn("rank", rank).filter((F.col("part") == "pair") | (F.col("rank") <= TOP))


def count_terms(texts: DataFrame, hashed: DataFrame, n_shards: int) -> DataFrame:
    """``lang, source, shard, place, n``: how often each source has each kept term."""
    spark = texts.sparkSession
    n_rounds = (hashed.agg(F.sum("size")).first()[0] or 0) // ROUND_TERMS + 1
    counts = spark.createDataFrame([], COUNTS)
    for r in range(n_rounds):
        shards = defaultdict(list)
        for row in hashed.filter(F.col("shard") % n_rounds == r).collect():
            shards[row["lang"]].append(row)
        places = spark.sparkContext.broadcast({lang: TermPlaces(n_shards, own) for lang, own in shards.items()})
        counts = counts.unionByName(texts.mapInPandas(recount(places), COUNTS))
    return counts.groupBy("lang", "source", "shard", "place").agg(F.sum("n").alias("n")).checkpoint()


def with_totals(texts: DataFrame, counts: DataFrame, hashed: DataFrame) -> DataFrame:
    """Each source, and a null source for its whole language, with its smoothed total, once for each shard of the language."""
    sources = texts.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    languages = sources.groupBy("lang").agg(F.lit(None).cast("string").alias("source"), F.sum("n").alias("n"))
    kept = hashed.groupBy("lang").agg(F.sum("size").alias("terms"))
    groups = sources.unionByName(languages).join(kept, "lang", "left").join(hashed.select("lang", "shard", "size"), "lang", "left")
    groups = groups.fillna(0, ["n", "terms", "shard", "size"])
    return groups.select("lang", "shard", "source", "size", (F.col("n") + PRIOR * F.col("terms")).alias("total"))
