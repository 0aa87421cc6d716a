"""Documents whose word n-grams have a Jaccard similarity above a threshold.

Texts with the same n-grams count as one.  Similar sets share a signature (see
``Signatures``), so sets are shuffled by signature and those that meet are
candidates.  A parity sketch of each set gives a lower bound on how many elements
two sets differ in and rules out nearly all false candidates; the rest are compared
in full.  Links are joined into groups as connected components.

A signature that very many sets share (near copies of one text, or a passage found
everywhere) makes no pairs.  Such sets are gathered into clusters and compared
sketch by sketch in blocks of bounded size.  A first pass links each set to the
nearest one, a second emits only pairs between groups that are still apart.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayflow.llm.hashing import scramble
from relayflow.llm.joins import HOT_SHARE, join_hot_keys
from relayflow.operators.graph import component_labels

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Bits of a parity sketch.
SKETCH_BITS = 1024
#: Sets that may share a signature before they are compared in blocks, and sets in a block.
CROWD = 32
BLOCK = 1024
#: Slots of the bitmap that picks the texts whose sets are compared in full.
BITMAP = 1 << 22
#: Texts whose sets a task holds at a time.
TEXTS = 500
#: Bytes that Spark hands to a Python task at a time.
BATCH_BYTES = 4 << 20


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    LIMIT = 200_000

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORD_HASHES = WordHashes()


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words stand between ASCII white space and A-Z are lower-cased.  A text with
    fewer words is one n-gram; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = WORD_HASHES.of(found)
    n = min(words, len(hashes))
    grams = hashes[: len(hashes) - n + 1]
    for i in range(1, n):
        grams = scramble(grams) + hashes[i:len(hashes) - n + 1 + i]
    return np.unique(scramble(grams))


def sketch(elements: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """For each slot whether an odd number of elements falls into it.

    Every element in which two sets differ changes one bit, so two sketches
    differ in no more bits than the sets do in elements.
    """
    slots = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((slots & 1).astype(np.uint8)).tobytes()


def wide_sketch(elements: np.ndarray) -> bytes:
    """The set's size and a sketch of four to eight bits an element, so that it tells as much of a long text as of a short one."""
    return len(elements).to_bytes(8, "little") + sketch(elements, max(SKETCH_BITS, 1 << (4 * len(elements) - 1).bit_length()))


def _wide_sketches_allow(a: bytes, b: bytes, threshold: float) -> bool:
    x, y = sorted((np.frombuffer(v, np.uint8, offset=8) for v in (a, b)), key=len)
    while len(y) > len(x):  # both halves together are the sketch of half as many bits
        y = y[: len(y) // 2] ^ y[len(y) // 2:]
    return np.bitwise_count(x ^ y).sum() <= _allowed(*(int.from_bytes(v[:8], "little") for v in (a, b)), threshold)


def _similar(a: bytes, b: bytes, threshold: float) -> bool:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = len(x) + len(y) - len(np.union1d(x, y))
    return both >= threshold * (len(x) + len(y) - both) - 1e-9


class Signatures:
    """Keys that two sets share whenever their similarity reaches ``threshold``.

    Sizes are cut into bands.  Two sets that similar differ in at most ``H``
    elements, ``H`` following from the larger one's band.  Each band deals all
    possible elements into segments by hash, and by the pigeonhole principle
    the two sets agree on some segment:

    * with ``H + 1 + 2 * spare`` segments on at least ``2 * spare + 1`` whole ones, so each set
      may leave out its ``spare`` smallest, which tell least;
    * with ``H // 2 + 1`` segments they differ in at most one element of some
      segment, so each set gives that segment and what is left of it
      without one element each.

    The second way needs a key for each element but its segments are twice as
    large.  Each band uses the cheaper way, counting keys and expected chance matches.
    """

    def __init__(self, threshold: float, spare: float = 0.1, growth: float = 1.25):
        self.threshold, self.spare, self.growth = threshold, spare, growth

    def band(self, size: int) -> int:
        """The band of a size: bands begin at the powers of ``growth``."""
        band = int(np.log(size) / np.log(self.growth))
        while self.largest(band) < size:
            band += 1
        return band

    def largest(self, band: int) -> int:
        return int(self.growth ** (band + 1))

    def differing(self, band: int) -> int:
        """The most elements in which a set of this band and a smaller similar one differ."""
        t = self.threshold
        return int(np.floor(2 * self.largest(band) * (1 - t) / (1 + t) + 1e-9))

    def of(self, elements: np.ndarray) -> np.ndarray:
        n = len(elements)
        if not n:
            return np.zeros(0, np.uint64)
        keys = []
        for band in range(self.band(n), self.band(int(np.floor(n / self.threshold + 1e-9))) + 1):
            keys.append(self._keys(elements, band))
        return np.concatenate(keys)

    def _keys(self, elements: np.ndarray, band: int) -> np.ndarray:
        h = self.differing(band)
        near = self.one_missing(band)
        spare = 0 if near else int(np.ceil(self.spare * h)) if h else 0
        segments = h // 2 + 1 if near else h + 1 + 2 * spare
        hashes = scramble(elements + np.uint64(band + 1))
        segment = (hashes >> np.uint64(33)) % np.uint64(segments)
        count = np.bincount(segment.astype(np.int64), minlength=segments)
        total = np.zeros(segments, np.uint64)
        np.add.at(total, segment.astype(np.int64), hashes)
        label = np.arange(segments, dtype=np.uint64) * np.uint64(1000003) + np.uint64(band << 40)
        if near:
            where = segment.astype(np.int64)
            less = total[where] - hashes
            return np.concatenate([scramble(total + scramble(label)), scramble(less + scramble(label[where]))])
        keep = np.argsort(count, kind="stable")[spare:]
        return scramble(total[keep] + scramble(label[keep]))

    def one_missing(self, band: int) -> bool:
        return self.largest(band) <= 60


def _allowed(size_a, size_b, threshold: float):
    """The most elements in which two sets of these sizes differ if they are similar."""
    return (size_a + size_b) * (1 - threshold) / (1 + threshold) + 1e-6


def _near(rows: pd.DataFrame, split: int, threshold: float, nearest: bool) -> pd.DataFrame:
    """Pairs of rows whose sketches allow similarity: among all rows, or between those before and from ``split``.

    Rows of the same ``family`` make no pair.  If ``nearest``, each row is paired with the
    nearest later one only, and two blocks by their nearest rows.
    """
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
    node, size, family = (rows[c].to_numpy() for c in ("node", "size", "family"))
    pairs, closest = [np.zeros((2, 0), np.int64)], SKETCH_BITS + 1
    for i in range(split or len(rows)):
        later = slice(max(i + 1, split), None)
        apart = np.bitwise_count(sketches[later] ^ sketches[i]).sum(axis=1)
        hit = np.flatnonzero((apart <= _allowed(size[later], size[i], threshold)) & (family[later] != family[i]))
        if nearest and len(hit):
            hit = hit[[np.argmin(apart[hit])]]
            if split and apart[hit[0]] >= closest:
                continue
            if split:
                pairs, closest = [], apart[hit[0]]
        pairs.append(np.stack([np.full(len(hit), node[i]), node[hit + later.start]]))
    a, b = np.concatenate(pairs, axis=1)
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _meetings(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Pairs of sets that share a signature; for crowded ones each set with the first.

    ``batches`` are sorted by signature.  What may go on in the next batch is held back.
    """
    rest, crowded, hub = pd.DataFrame(), None, 0
    for batch in _with_end(batches):
        last = batch is None
        rows = pd.concat([rest, batch]) if not last and len(rest) else (rest if last else batch)
        if not len(rows):
            continue
        key, node, size = (rows[c].to_numpy() for c in ("signature", "node", "size"))
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        length = np.diff(np.r_[first, len(key)])
        held = 0 if last or length[-1] > CROWD or key[-1] == crowded else int(length[-1])
        rest = rows.iloc[len(rows) - held:] if held else pd.DataFrame()
        run = np.repeat(np.arange(len(first)), length)
        many = length > CROWD
        heads = node[first].copy()
        if key[0] == crowded:
            many[0], heads[0] = True, hub
        if many[-1]:
            crowded, hub = key[-1], heads[-1]
        usable = np.arange(len(key)) < len(key) - held
        star = many[run] & usable & (node != heads[run])
        out = [np.stack([heads[run][star], node[star], np.ones(star.sum(), np.int64)])]
        calm = ~many[run] & usable
        for step in range(1, int(length[~many].max(initial=1))):
            at = np.flatnonzero(calm[step:] & (run[step:] == run[:-step]))
            a, b = at, at + step
            close = np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b]) - 1e-9
            a, b = node[a[close]], node[b[close]]
            out.append(np.stack([a, b, np.zeros(len(a), np.int64)]))
        found = pd.DataFrame(np.concatenate(out, axis=1).T, columns=["a", "b", "crowd"])
        found[["a", "b"]] = np.sort(found[["a", "b"]].to_numpy(), axis=1)
        yield found[found["a"] != found["b"]].drop_duplicates().astype({"crowd": "int32"})


def _few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows again in frames of at most ``TEXTS``."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch.iloc[start:start + TEXTS]


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


@contextlib.contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Python tasks get at most ``BATCH_BYTES`` at a time: pairs carry two whole sets each, and thousands of them fill a worker's memory."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def link_similar(docs: DataFrame, words: int = 5, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``threshold`` or more.

    Returns ``doc_id, n_shingles, component_id`` for each row; ``component_id`` is the
    smallest id that links reach.  Texts without words are linked with nothing and
    keep their own id.  Null ids are smaller than none: a group of null ids only has
    a null component.
    """
    with _small_batches(docs.sparkSession):
        return _link_similar(docs, words, threshold, doc_id, text)


def _link_similar(docs: DataFrame, words: int, threshold: float, doc_id: str, text: str) -> DataFrame:
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few(batches):
            sets = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                "node": [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets],
                "sketch": [sketch(s) for s in sets]})

    marks = rows.mapInPandas(describe, "doc_id long, n_shingles long, node long, sketch binary").checkpoint()
    n_rows = marks.count()
    nodes = marks.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"),
        F.first("sketch").alias("sketch")).checkpoint()
    # At most 1 / HOT_SHARE texts; of their copies only one gives signatures.
    hot = {r["node"]: r["first_id"] for r in nodes.filter(F.col("copies") >= n_rows * HOT_SHARE).select("node", "first_id").collect()}
    signatures = Signatures(threshold)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _few(batches):
            keys, node, size = [], [], []
            for i, t in zip(part["doc_id"], part["text"]):
                own = shingles(t, words)
                name = xxhash.xxh64_intdigest(own.tobytes()) - (1 << 63)
                if len(own) and (name not in hot or hot[name] is None or hot[name] == i):
                    keys.append(signatures.of(own))
                    node.append(np.full(len(keys[-1]), name))
                    size.append(np.full(len(keys[-1]), len(own), np.int32))
            if keys:
                yield pd.DataFrame({"signature": np.concatenate(keys).view(np.int64), "node": np.concatenate(node), "size": np.concatenate(size)})

    signed = rows.mapInPandas(sign, "signature long, node long, size int")
    met = signed.repartition("signature").sortWithinPartitions("signature", "node").mapInPandas(
        lambda batches: _meetings(batches, threshold), "a long, b long, crowd int").distinct().checkpoint()
    slim = nodes.select("node", "size", "sketch")
    crowds = _crowds(met.filter("crowd = 1"), slim).checkpoint()
    pairs = _plausible(met.filter("crowd = 0"), slim, threshold).unionByName(
        _plausible_in_crowds(crowds.withColumn("family", F.col("node")), threshold, nearest=True)).distinct().checkpoint()
    # Each set is first compared with one other only; most near copies are linked by then.
    tried = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b").checkpoint()
    links = _verified(tried, rows, nodes, words, threshold)
    labels = component_labels(links.toDF("src", "dst"))
    # What is left are pairs between the groups found.
    families = _families(labels)
    known = crowds.join(families, "node", "left").withColumn("family", F.coalesce("family", "node"))
    others = _plausible_in_crowds(known, threshold, nearest=False).unionByName(_apart(pairs, families).select("a", "b")).distinct().join(
        tried, ["a", "b"], "left_anti").checkpoint()
    # First each group is tried with one other, then one pair of each two groups: that joins most that belong together, by few links.
    # All others are then compared between those still apart.
    for each in (["high"], ["high", "low"], []):
        some = _apart(others, _families(labels))
        if each:
            some = some.groupBy(*each).agg(F.min(F.struct("low", "a", "b")).alias("pair")).select("pair.*")
        some = some.select("a", "b").checkpoint()
        if some.isEmpty():
            break
        near = _compared(some, rows, nodes, words, wide_sketch, _wide_sketches_allow, threshold)
        more = _verified(near, rows, nodes, words, threshold)
        labels = component_labels(labels.toDF("src", "dst").unionByName(more.toDF("src", "dst"))).checkpoint()

    labelled = nodes.drop("sketch").join(labels.withColumnRenamed("name", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(first, "component").select("node", "copies", "component_id").checkpoint()
    found = join_hot_keys(marks.filter("n_shingles > 0").drop("sketch"), groups, "node", "copies", n_rows)
    return found.select("doc_id", "n_shingles", "component_id").unionByName(
        marks.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _families(labels: DataFrame) -> DataFrame:
    return labels.select(F.col("name").alias("node"), F.col("component").alias("family"))


def _apart(pairs: DataFrame, families: DataFrame) -> DataFrame:
    """Pairs of sets that are not in one family, with both families (``low, high``); a set without a family is one by itself."""
    for side in ("a", "b"):
        family = families.select(F.col("node").alias(side), F.col("family").alias(f"family_{side}"))
        pairs = pairs.join(family, side, "left").withColumn(f"family_{side}", F.coalesce(f"family_{side}", side))
    return pairs.where("family_a != family_b").select(
        "a", "b", F.least("family_a", "family_b").alias("low"), F.greatest("family_a", "family_b").alias("high"))


def _plausible(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sketches allow similarity."""

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, allowed: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint64).reshape(len(s), -1) for s in (a, b))
        return pd.Series(np.bitwise_count(x ^ y).sum(axis=1) <= allowed.to_numpy())

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    joined = pairs.select("a", "b").join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b")
    return joined.filter(near("sketch_a", "sketch_b", _allowed(F.col("size_a"), F.col("size_b"), threshold))).select("a", "b")


def _crowds(stars: DataFrame, nodes: DataFrame) -> DataFrame:
    """The sets of each cluster of crowded signatures, dealt into blocks."""
    members = component_labels(stars.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("name", "node")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return members.join(nodes, "node").join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))


def _plausible_in_crowds(crowds: DataFrame, threshold: float, nearest: bool) -> DataFrame:
    """Pairs within each cluster whose sketches allow similarity, block by block; see ``_near`` for ``family`` and ``nearest``."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = crowds.withColumn("other", other).select(
        "component", "node", "size", "sketch", "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).cast("int").alias("right"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["right", "node"])
        split = 0 if group["i"].iloc[0] == group["j"].iloc[0] else int((group["right"] == 0).sum())
        if split == len(group) or (not split and group["i"].iloc[0] != group["j"].iloc[0]):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        return _near(group, split, threshold, nearest)

    return spread.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")


def _verified(pairs: DataFrame, rows: DataFrame, nodes: DataFrame, words: int, threshold: float) -> DataFrame:
    """Pairs whose whole sets are similar."""
    return _compared(pairs, rows, nodes, words, np.ndarray.tobytes, _similar, threshold)


def _compared(pairs: DataFrame, rows: DataFrame, nodes: DataFrame, words: int, value: Callable[[np.ndarray], bytes],
              test: Callable[[bytes, bytes, float], bool], threshold: float) -> DataFrame:
    """Pairs that pass ``test`` by the ``value`` of their sets, which is sent once for each pair."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "first_id"), "node")
    slot = F.pmod(F.xxhash64("first_id"), F.lit(BITMAP)).cast("int")
    bitmap = np.zeros(BITMAP, bool)
    bitmap[wanted.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    packed = np.packbits(bitmap)

    def values_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(packed).astype(bool)
        for batch in _few(batches):
            sets = [shingles(t, words) for t in batch["text"][bits[batch["slot"].to_numpy()]]]
            yield pd.DataFrame({"node": [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets], "value": [value(s) for s in sets]})

    slots = rows.select("text", F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP)).cast("int").alias("slot"))
    values = slots.mapInPandas(values_of, "node long, value binary").join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"])

    @F.pandas_udf("boolean")
    def passes(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([test(x, y, threshold) for x, y in zip(a, b)], dtype=bool)

    def side(name: str) -> DataFrame:
        return values.select(F.col("node").alias(name), F.col("value").alias(f"value_{name}"))

    return pairs.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b").filter(
        passes("value_a", "value_b")).select("a", "b").checkpoint()


def one_of_each_group(docs: DataFrame, words: int = 5, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their group: those with its smallest id."""
    groups = link_similar(docs, words, threshold, doc_id, text)
    dropped = groups.filter("not doc_id <=> component_id").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped.hint("merge"), F.col(doc_id) == F.col("__dropped"), "left_anti")
