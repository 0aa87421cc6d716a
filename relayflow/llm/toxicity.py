"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is trained on texts labelled toxic, one on ordinary texts.  Both spell
words character by character, so an inflected or rare form of an expression is
judged by the stem it shares with known forms.  Below the class-specific counts
both models back off to the same pooled counts: what neither class has seen
often is equally likely under both and moves no score.  A text's score is the
difference of the two log-likelihoods per word, turned into a probability by a
logistic curve fitted on labelled texts that the counts have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Longest character sequence counted, its predicted character included.
ORDER = 6
#: Labelled documents the models learn from at most: a model must fit in every
#: task's memory, and more texts no longer change it much.  All their words count.
MAX_LABELLED = 12_000
#: Taken off each count for what was never seen; texts that a context's shorter
#: one counts for; and the log-ratio up to which a word tells nothing.
DISCOUNT = 0.9
BACKOFF_TEXTS = 5.0
MARGIN = 3.0
#: Characters of a word that are spelled; the rest of a longer run of letters
#: is spelled as further words.
MAX_WORD = 40
#: Words whose scores a task keeps, the memory being emptied when it is full, and words scored at a time.
CACHED_WORDS = 150_000
SCORED_WORDS = 20_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text; runs over ``MAX_WORD`` letters in pieces."""
    found = WORD.findall((text or "").lower())
    if found and max(map(len, found)) > MAX_WORD:
        found = [w[i:i + MAX_WORD] for w in found for i in range(0, len(w), MAX_WORD)]
    return found


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character sequences that end at each letter of each word.

    Returns ``(hashes, word)``: ``hashes[k - 1]`` has the sequences of ``k``
    characters, word starts and ends included, and ``word`` the word's position.
    """
    pad = "\x02" * (ORDER - 1)
    joined = "".join([pad + w + "\x03" for w in words])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), size)
    ends = np.arange(len(word)) + (ORDER - 1) * (word + 1)
    hashes = np.empty((ORDER, len(word)), np.uint64)
    code = np.zeros(len(word), np.uint64)
    for k in range(ORDER):
        code = (code ^ (codes[ends - k] + np.uint64(k << 32))) * _MIX
        code ^= code >> np.uint64(29)
        hashes[k] = code
    return hashes, word


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ToxicityModel:
    """Both Kneser-Ney models, kept as the log-ratio of their probabilities.

    ``grams[k]`` are sorted hashes of known sequences with their log-ratios, and
    ``contexts[k]`` of known contexts with the log-ratio of the two back-off weights.
    """

    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    slope: float = 1.0
    offset: float = 0.0

    def word_ratios(self, words: list[str]) -> np.ndarray:
        """log p(word | toxic) - log p(word | ordinary) of each word."""
        if not words:
            return np.zeros(0)
        hashes, word = _grams(words)
        context = _contexts(hashes, word)
        ratio, open_ = np.zeros(len(word)), np.arange(len(word))
        for k in range(ORDER - 1, 0, -1):
            if not len(open_):
                break
            keys, values = self.grams[k]
            at, known = _find(keys, hashes[k][open_])
            ratio[open_[known]] += values[at[known]]
            open_ = open_[~known]
            keys, values = self.contexts[k]
            at, known = _find(keys, context[k][open_])
            ratio[open_[known]] += values[at[known]]
        return np.bincount(word, ratio, len(words))


def _contexts(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of what stands before each letter, by the length of the sequence it ends."""
    before = np.zeros_like(hashes)
    first = np.r_[True, word[1:] != word[:-1]]
    for k in range(1, ORDER):
        before[k][1:] = hashes[k - 1][:-1]
        before[k][first] = np.uint64(k)
    return before


SEQUENCES = "k int, gram long, context long, shorter long, words long, toxic long, texts long"


def count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Character sequences of words (``word, toxic, texts``), by length less one (``k``), with what they begin
    (``context``) and end with (``shorter``), and their numbers of words, toxic texts and all texts."""
    for batch in batches:
        hashes, word = _grams(batch["word"].tolist())
        begins = np.r_[True, word[1:] != word[:-1]]
        for k in range(1, ORDER):
            keys, first, gram = np.unique(hashes[k], return_index=True, return_inverse=True)
            frame = {
                "k": np.full(len(keys), k, np.int32), "gram": keys.view(np.int64),
                "context": np.where(begins[first], np.uint64(k), hashes[k - 1][first - 1]).view(np.int64),
                "shorter": hashes[k - 1][first].view(np.int64), "words": np.bincount(gram, minlength=len(keys))}
            for c in ("toxic", "texts"):
                frame[c] = np.bincount(gram, batch[c].to_numpy()[word], len(keys)).astype(np.int64)
            yield pd.DataFrame(frame)


def fit_counts(sequences: pd.DataFrame) -> ToxicityModel:
    """Kneser-Ney models from the summed rows of ``count_sequences``, one for each sequence.

    Pairs of characters get one probability from the pooled counts of both
    classes (in how many different words they occur); longer sequences have their
    own counts in each class and back off to the next shorter one.
    """
    nothing = np.zeros(1, np.uint64), np.zeros(1)
    model = ToxicityModel([nothing], [nothing])
    lower: tuple = ()
    for k in range(1, ORDER):
        rows = sequences[sequences["k"] == k]
        keys, context, shorter = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("gram", "context", "shorter"))
        order = np.argsort(keys)
        keys, context, shorter = keys[order], context[order], shorter[order]
        words, toxic, texts = (rows[c].to_numpy(float)[order] for c in ("words", "toxic", "texts"))
        heads, head = np.unique(context, return_inverse=True)
        if k == 1:
            shared = words / np.bincount(head, words, len(heads))[head]
            model.grams.append((keys, np.zeros(len(keys))))
            model.contexts.append((heads, np.zeros(len(heads))))
            lower = keys, shared, shared
            continue
        below = np.searchsorted(lower[0], shorter)
        probs, weights = [], []
        for c, own in enumerate((toxic, texts - toxic)):
            cut = np.minimum(own, DISCOUNT)
            mass = np.bincount(head, own, len(heads)) + BACKOFF_TEXTS
            weights.append((np.bincount(head, cut, len(heads)) + BACKOFF_TEXTS) / mass)
            probs.append((own - cut) / mass[head] + weights[c][head] * lower[1 + c][below])
        model.grams.append((keys, np.log(probs[0] / probs[1])))
        model.contexts.append((heads, np.log(weights[0] / weights[1])))
        lower = keys, *probs
    return model


def fit_curve(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from ratios to probabilities."""
    scale = ratios.std() or 1.0
    x = np.stack([ratios / scale, np.ones(len(ratios))])

    def loss(beta: np.ndarray) -> float:
        return float(np.logaddexp(0, beta @ x).sum() - (beta @ x) @ toxic + 0.05 * beta @ beta)

    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(2), x @ (toxic - p) - 0.1 * beta)
        while loss(beta + step) > loss(beta) and abs(step).max() > 1e-6:
            step /= 2  # separable texts would make a full step overshoot
        beta = beta + step
    return float(beta[0] / scale), float(beta[1])


def text_ratio(model: ToxicityModel):
    """A column function: a text's log-likelihood ratio per word.

    Words whose ratio is below ``MARGIN`` count as equally likely in both classes.
    """

    @F.pandas_udf("double")
    def ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            out = np.zeros(len(texts))
            for start in range(0, len(texts), 500):
                part = [words_of(t) for t in texts.iloc[start:start + 500]]
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = list({w for words in part for w in words} - known.keys())
                for at in range(0, len(new), SCORED_WORDS):
                    some = new[at:at + SCORED_WORDS]
                    known.update(zip(some, np.maximum(model.word_ratios(some) - MARGIN, 0).tolist()))
                out[start:start + 500] = [sum(map(known.__getitem__, w)) / max(len(w), 1) for w in part]
            yield pd.Series(out)

    return ratio


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic", order: Column | None = None) -> ToxicityModel:
    """Fit the models on at most ``MAX_LABELLED`` rows of ``labelled`` (text, 0/1 label).

    ``order`` picks the rows (default: by a hash of the text).  Two thirds give the
    counts, summed in Spark over all their words, and the rest the logistic curve.  Rows
    without a label are ignored; without texts of both classes every score is the
    share of toxic ones.
    """
    rows = labelled.select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(toxic).cast("int").alias("toxic"),
        (order if order is not None else F.xxhash64(F.col(text))).alias("order"),
    ).filter("toxic in (0, 1)")
    picked = rows.orderBy("order", "text", "toxic").limit(MAX_LABELLED).withColumn("part", F.pmod("order", F.lit(3))).checkpoint()

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set(words_of(t))))

    words = picked.filter("part > 0").select("toxic", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    sequences = words.mapInPandas(count_sequences, SEQUENCES).groupBy("k", "gram").agg(
        *[F.min(c).alias(c) for c in ("context", "shorter")], *[F.sum(c).alias(c) for c in ("words", "toxic", "texts")]).toArrow().to_pandas()
    n_toxic = int(sequences["toxic"].sum())
    if not n_toxic or n_toxic == int(sequences["texts"].sum()):
        share = picked.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel(slope=0.0, offset=float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    model = fit_counts(sequences)
    del sequences
    held = picked.filter("part = 0").select(text_ratio(model)("text").alias("ratio"), "toxic").toPandas()
    model.slope, model.offset = fit_curve(held["ratio"].to_numpy(), held["toxic"].to_numpy())
    return model


def score(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic (null and empty texts: as one without known words)."""
    if not model.grams:
        return F.lit(1 / (1 + float(np.exp(-model.offset))))
    return 1 / (1 + F.exp(-(F.lit(model.slope) * text_ratio(model)(text) + F.lit(model.offset))))


#: From this probability a text counts as toxic.
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring (a quarter of all, by checksum)."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learnable(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels that may be learnt from.

    At most ``2 * MAX_LABELLED`` labels, picked by a hash of their ids, are joined with texts.
    """
    some = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(2 * MAX_LABELLED)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic")
