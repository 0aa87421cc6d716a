"""Filter audit, repeated passages and source divergence against brute force, on small made-up rows."""

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from relayflow.llm import divergence, filter_audit, perfect_hash, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def failures(rows, doc_id, text):
    words = WORD.findall(text)
    return {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(i is not None and (doc_id is None or i < doc_id) and (t or "") == text for i, t in rows),
    }


def test_filter_audit_equals_running_the_filters(spark, documents, odd_documents):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(20, 140):
        n = int(rng.integers(1, 120))
        words = [f"w{rng.integers(0, 60 if i % 3 else 400)}" for _ in range(n)] + ["LOUD"] * int(rng.integers(0, 4)) + ["#"] * int(rng.integers(0, 2))
        rows.append((i, rows[-1][1] if i % 7 == 0 else " ".join(words), "ab"[i % 2]))
    docs = documents(rows).unionByName(odd_documents)
    labels = spark.createDataFrame([(i, i % 2, i // 2 % 2) for i in range(0, 120)] + [(200, None, 1)], "doc_id long, quality int, toxic int")
    given = [(r["doc_id"], r["text"] or "", r["source"] or "") for r in docs.collect()]
    texts = [(i, t) for i, t, _ in given]
    fails = [(part, failures(texts, i, t), i is not None and i < 120 and i % 2 == 1, i is not None and i < 120 and i // 2 % 2 == 1) for i, t, part in given]
    wanted = {}
    for part in {p for p, *_ in fails}:
        own = [f for f in fails if f[0] == part]
        shapley = Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[1][f]]
                kept = [d for d in left if not d[1][f]]
                shapley[f] += len(gone)
                wanted[part, "".join(order), step] = [
                    len(kept), len(gone), sum(d[1][f] for d in own) - len(gone), sum(d[1][f] and sum(d[1].values()) == 1 for d in own),
                    sum(d[2] for d in gone), sum(d[3] for d in gone), f]
                left = kept
        for (p, _, _), row in wanted.items():
            if p == part:
                row[-1] = shapley[row[-1]]
    found = filter_audit.audit_filters(docs, labels).collect()
    assert len(found) == len(wanted)
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in found} == wanted


def without_repeats(rows, size):
    """The kept words of each row, looking up every window among all earlier ones."""
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0))
    seen, kept = {}, {}
    for k in order:
        words = WORD.findall(rows[k][1] or "")
        drop = set()
        for start in range(len(words) - size + 1):
            place = (rows[k], start)
            if seen.setdefault(tuple(words[start:start + size]), place) != place:
                drop.update(range(start, start + size))
        kept[k] = (rows[k][0], len(words), len(drop), " ".join(w for i, w in enumerate(words) if i not in drop))
    return Counter(kept.values())


@pytest.mark.parametrize("size", [3, 20])
def test_repeated_passages_equal_looking_up_every_window(documents, odd_documents, size):
    rng = np.random.default_rng(size)
    passages = [" ".join(f"p{rng.integers(0, 9)}" for _ in range(30)) for _ in range(5)]
    rows = [(i, " ".join([f"x{rng.integers(0, 40)}", passages[rng.integers(0, 5)], *(f"y{rng.integers(0, 9)}" for _ in range(rng.integers(0, 40))),
                          passages[rng.integers(0, 5)]]), "s") for i in rng.permutation(np.arange(100, 180)).tolist()]
    rows += [(500, "again and " * 60, "s"), (501, "one two", "s"), (502, "Case " * 25, "s"), (503, "case " * 25, "s")]
    docs = documents(rows).unionByName(odd_documents.filter("doc_id is not null"))
    given = [(r["doc_id"], r["text"]) for r in docs.collect()]
    found = repeats.remove_repeats(docs, size).collect()
    assert Counter(map(tuple, found)) == without_repeats(given, size)


def test_rows_without_ids_lose_what_others_have(documents):
    text = " ".join(f"w{i}" for i in range(25))
    found = repeats.remove_repeats(documents([(None, text + " end", "a"), (4, text, "a"), (None, None, "a")])).collect()
    assert Counter(map(tuple, found)) == Counter([(4, 25, 0, text), (None, 26, 25, "end"), (None, 0, 0, "")])


def test_perfect_hashes_leave_no_gaps():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 50, 5000):
        keys = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        numbers = perfect_hash.build(keys)
        found = perfect_hash.places(keys, numbers[(keys % np.uint64(len(numbers))).astype(np.int64)], len(keys))
        assert sorted(found.tolist()) == list(range(len(keys)))


def divergence_by_hand(rows, least, top=50):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(text.translate(UPPER))
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for source, c in groups.items():
            total = sum(c[t] for t in kept) + 5 * len(kept)
            share[source] = {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}
        for a in groups:
            if a is None:
                continue
            pairs = [(-sum(abs(share[a][t] - share[b][t]) for t in kept), b) for b in groups if b not in (a, None)]
            excess = [(share[None][t] - share[a][t], t.encode()) for t in kept if groups[a][t] and share[a][t] > share[None][t]]
            out += [(lang, a, "pair", b, -v, i) for i, (v, b) in enumerate(sorted(pairs), 1)]
            out += [(lang, a, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(excess)[:top], 1)]
    return Counter(out)


@pytest.mark.parametrize("round_terms", [1_000_000, 100])
def test_source_divergence_equals_counting_by_hand(spark, monkeypatch, round_terms):
    monkeypatch.setattr(divergence, "ROUND_TERMS", round_terms)
    monkeypatch.setattr(divergence, "SHARD_TERMS", 40)
    rng = np.random.default_rng(9)
    vocabulary = [f"{'aeiou'[i % 5]}{'bcdfg'[i // 5 % 5]}{'é漢xÉz'[i // 25 % 5]}{'klmno'[i // 125]}" for i in range(300)]
    rows = [(" ".join(vocabulary[int(300 * u ** 2)].title() for u in rng.random(rng.integers(5, 60))), ("en", "de")[i % 2], f"s{i % 7 % 5}") for i in range(160)]
    rows += [(None, "en", None), ("12 34 _-", "en", "digits"), ("rare words", "fr", "a"), ("other", "fr", "b"), (None, None, None), ("x" * 3000, "en", "s1")]
    docs = spark.createDataFrame([(i, *r, 1, 2) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, place int, term int")
    found = divergence.audit_sources(docs, min_documents=6)
    wanted = divergence_by_hand([tuple(v or "" for v in r) for r in rows], 6)
    assert Counter(map(tuple, found.collect())) == wanted


def test_empty_tables(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents([]), labels).collect() == []
    assert repeats.remove_repeats(documents([])).collect() == []
    assert divergence.audit_sources(documents([])).collect() == []
