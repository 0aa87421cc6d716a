"""Operators on document tables against brute force, on small made-up rows."""

import datetime as dt
import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relayflow.llm import bpe, exact, fingerprints, id_files, language_model, mixing, pseudonyms, similarity, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def special_documents(documents, odd_documents):
    """Also texts with and almost with special tokens, made up."""
    texts = ["<|ENDOFTEXT|> a<|endoftext|>b <|StartOfText|><|startoftext|>", "<|ENDOFTEXT|>\u061c", "\x1c \x1d<|endoftext|> \x1d", "<|EndOfText|>!"]
    return odd_documents.unionByName(documents([(20 + i, text, "é") for i, text in enumerate(texts)]))


def test_ids_equal_the_librarys_and_decode_back(special_documents):
    library = Tokenizer.from_file(TOKENIZER)
    for row in bpe.encode_documents(special_documents, TOKENIZER).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)


def test_overlapping_pairs_merge_as_in_the_library():
    library, encoder = Tokenizer.from_file(TOKENIZER), bpe.BytePairEncoder(TOKENIZER)
    words = ["a" * n for n in range(1, 40)] + ["ab" * 300, "nnnnananan", "!!!!!!!", "ÀÉÎ", "1"]
    for word, ids in zip(words, encoder.encode(words)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_elias_fano_finds_every_number():
    rng = np.random.default_rng(3)
    for values in ([], [0], [5], [0, 0, 0, 7, 7, 90_000], np.cumsum(rng.integers(0, 900, 3000)), np.cumsum(rng.integers(0, 2, 3000))):
        coded = id_files.EliasFano.from_bytes(id_files.EliasFano.of(np.array(values, np.int64)).to_bytes())
        assert coded.all().tolist() == list(values)
        assert [coded[i] for i in range(len(values))] == list(values)


def test_no_column_is_replaced(documents):
    docs = documents([(1, "a b", "s")]).withColumnRenamed("digest", "decoded")
    with pytest.raises(ValueError):
        bpe.encode_documents(docs, TOKENIZER)
    row = bpe.encode_documents(docs, TOKENIZER, decoded="back").first()
    assert (row["decoded"], row["back"], row["n_tokens"]) == ("x", "a</w> b</w>", 2)


def test_id_files_round_trip(spark, special_documents, tmp_path):
    folder = str(tmp_path / "ids")
    id_files.write_ids(special_documents, folder, TOKENIZER, end_id=2, shards=3)
    read = id_files.read_ids(spark, folder).orderBy("start").collect()
    library = Tokenizer.from_file(TOKENIZER)
    wanted = Counter((r["doc_id"], *library.encode(r["text"] or "", add_special_tokens=False).ids, 2) for r in special_documents.collect())
    assert Counter((r["doc_id"], *np.frombuffer(r["ids"], "<u4").tolist()) for r in read) == wanted
    ends = np.cumsum([r["n_tokens"] for r in read])
    assert [r["start"] for r in read] == [0, *ends[:-1]]
    ids = [r["doc_id"] for r in read if r["doc_id"] is not None]
    assert ids == sorted(ids)


def test_copies_stay_with_the_longest_original(spark, odd_documents):
    marks = exact.mark_copies(odd_documents, exact.DigestIndex(spark, "copies_test"))
    groups = defaultdict(list)
    for r in odd_documents.collect():
        groups[SPACE.sub("", r["text"] or "")].append((-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"]))
    wanted = Counter((i, hashlib.sha256(t.encode()).hexdigest(), min(g)[2], len(g)) for t, g in groups.items() for _, _, i in g)
    assert Counter(rows_of(marks.select("doc_id", "digest", "keep_id", "group_size"))) == wanted


def test_a_second_batch_is_compared_with_the_index(spark, documents):
    index = exact.DigestIndex(spark, "batches_test")
    first = exact.drop_copies(documents([(1, "one text", "a"), (2, "onetext", "a"), (2, "onetext", "a")]), index)
    assert rows_of(first.select("doc_id", "text")) == [(1, "one text")]
    second = exact.drop_copies(documents([(3, "one  text", "a"), (4, "another", "a"), (4, "another", "a")]), index)
    assert rows_of(second.select("doc_id", "text")) == [(4, "another")]
    assert index.read().count() == 2


@pytest.mark.parametrize("words, threshold", [(3, 0.9), (5, 0.8)])
def test_similar_documents_equal_all_pairs(documents, odd_documents, words, threshold):
    rng = np.random.default_rng(words)
    base = [" ".join(rng.choice([f"w{i}" for i in range(300)], n)) for n in (4, 12, 30, 80, 80, 200, 600)]
    rows = []
    for text in base:
        for _ in range(45):  # more than may share a signature before blocks are used
            own = text.split()
            for at in rng.integers(0, len(own), rng.integers(0, max(2, len(own) // 25))):
                own[at] = f"new{rng.integers(50)}"
            rows.append((len(rows) + 100, " ".join(own), "a"))
    docs = documents(rows).unionByName(odd_documents)
    sets = {}
    for r in docs.collect():
        found = SPACE.sub(" ", re.sub("[A-Z]+", lambda m: m[0].lower(), r["text"] or "")).split()
        sets[r["doc_id"], r["text"]] = frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()
    keys = list(sets)
    group = {k: k for k in keys}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, a in enumerate(keys):
        for b in keys[:i]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) >= threshold * max(len(x), len(y)) - 1e-9 and len(x & y) >= threshold * len(x | y) - 1e-9:
                group[root(a)] = root(b)
    least = defaultdict(list)
    for k in keys:
        least[root(k)].append(k[0])
    first = {r: min((i for i in ids if i is not None), default=None) for r, ids in least.items()}
    wanted = Counter((r["doc_id"], len(sets[r["doc_id"], r["text"]]), first[root((r["doc_id"], r["text"]))]) for r in docs.collect())
    assert Counter(rows_of(similarity.link_similar(docs, words, threshold))) == wanted


def test_mix_meets_every_target(documents, odd_documents):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 60))), f"s{i % 7 if i % 3 else 0}") for i in range(600)]
    docs = documents([(i + 20, t, s) for i, t, s in rows]).unionByName(odd_documents)
    mixed = mixing.mix(docs).collect()
    assert Counter(tuple(r) for r in mixed) == Counter(tuple(r) for r in mixing.mix(docs.repartition(5)).collect())
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r["repeats"] <= 3
        taken[r["source"]] += r["size"] * r["repeats"]
        target[r["source"]] = r["target"]
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len((r["text"] or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight, capped = {s: i % 3 + 1 for i, s in enumerate(names)}, set()
    while True:  # share out, cap, share the rest again
        unit = (sum(sizes.values()) - sum(3 * sizes[s] for s in capped)) / sum(weight[s] for s in names if s not in capped)
        more = {s for s in names if s not in capped and unit * weight[s] > 3 * sizes[s]}
        if not more:
            break
        capped |= more
    for s in names:
        assert target[s] == pytest.approx(3 * sizes[s] if s in capped else unit * weight[s])
        assert abs(taken[s] - target[s]) <= max(60, 0.01 * target[s]) or sizes[s] > 10_000
    assert mixing.repeat_documents(docs).count() == sum(r["repeats"] for r in mixed)


def test_reachable_sum_is_the_best():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = sorted(set(rng.integers(1, 30, 4).tolist()))
        counts = rng.integers(0, 4, len(lengths)).tolist()
        budget = int(rng.integers(0, 120))
        sums = {0}
        for length, n in zip(lengths, counts):
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = mixing.reachable_sum(lengths, counts, budget)
        assert all(0 <= c <= n for c, n in zip(chosen, counts))
        assert sum(c * length for c, length in zip(chosen, lengths)) == max(s for s in sums if s <= budget)


def test_fingerprints_follow_edits(odd_documents):
    rng = np.random.default_rng(4)
    text = "".join(rng.choice(list("abcdefgh "), 4000))
    marks = [fingerprints.fingerprint(t) for t in (text, text[:2000] + "an edit" + text[2000:], text[::-1])]
    df = odd_documents.sparkSession.createDataFrame([(marks[0], m) for m in marks], "a string, b string")
    same, edited, other = (r[0] for r in df.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and edited > 0.8 and other < 0.3


def test_next_document_goes_round(documents, odd_documents):
    ids = list(range(50, 0, -3))
    docs = documents([(i, f"text {i}", "a") for i in ids])
    pairs = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(docs).collect()}
    assert pairs == {i: f"text {j}" for i, j in zip(ids, ids[1:] + ids[:1])}
    assert fingerprints.with_next(odd_documents).count() == odd_documents.count()
    assert fingerprints.with_next(docs.limit(0)).count() == 0


def test_pseudonyms_keep_formats_and_links(documents):
    # Invented values; the card number is a well-known test number.
    text = "mail ann.b@mail.example.com or +1 (201) 555-0123, card 4111 1111 1111 1111 not 4111111111111112, born 1984-02-29, from 10.0.0.7."
    docs = documents([(1, text, "a"), (2, "again 4111 1111 1111 1111", "a"), (3, None, "a"), (4, "1984-02-30 is no date, 3.14 no address", "a")])
    new = {r["doc_id"]: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    found = re.fullmatch(
        r"mail ([a-z]{3}\.[a-z])@mail\.example\.com or \+1 \((\d{3})\) (\d{3}-\d{4}), card ((?:\d{4} ){3}\d{4}) not 4111111111111112, "
        r"born ((?:19|20)\d\d-\d\d-\d\d), from (\d+\.\d+\.\d+\.\d+)\.", new[1]["text"])
    assert found and new[1]["n_replaced"] == 5
    assert "4111 1111 1111 1111" not in new[1]["text"] and new[2]["text"] == "again " + found[4]
    assert (new[3]["text"], new[3]["n_replaced"]) == (None, 0)
    assert new[4]["text"] == "1984-02-30 is no date, 3.14 no address"


def test_number_permutation_is_one_to_one(spark):
    moved = spark.range(17 * 31).select(pseudonyms.permute_number(F.col("id"), (17, 31), "k").alias("x"))
    assert sorted(r[0] for r in moved.collect()) == list(range(17 * 31))


def test_pseudonyms_of_international_formats(spark):
    """Account numbers, day-first dates and foreign phone numbers; all values are made up or public examples."""
    def valid(account):
        account = account.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1

    values = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034", "01/02/1984", "31.12.1999", "+44 20 7946 0958", "+493012345678"]
    stay = ["DE88370400440532013000", "31/02/1984", "12/31/1984", "2 +5 10 20", "AB12 CDEF"]
    docs = spark.createDataFrame([(i, f"see {v} AND {v}, then") for i, v in enumerate(values + stay)], "doc_id int, text string")
    new = {r["doc_id"]: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    shape = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")})
    for i, value in enumerate(values):
        first, second = new[i]["text"].removeprefix("see ").removesuffix(", then").split(" AND ")
        assert first == second != value and first.translate(shape) == value.translate(shape) and new[i]["n_replaced"] == 2
        assert i > 2 or (valid(first) and first[:2] == value[:2])
    assert dt.datetime.strptime(new[3]["text"][4:14], "%d/%m/%Y") and new[5]["text"][4:8] == "+44 "
    assert all(new[len(values) + i]["text"] == f"see {v} AND {v}, then" for i, v in enumerate(stay))
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(docs.withColumn("n_replaced", F.lit(1)), "key")


def test_toxicity_on_held_out_texts(spark, odd_documents):
    rng = np.random.default_rng(5)
    plain, rude = [f"wo{i}rd" for i in range(400)], [f"grobi{e}" for e in "abcdefghijklmnop"]  # invented insults share a stem

    def text(toxic, forms):
        words = list(rng.choice(plain, 60))
        return " ".join(words + list(rng.choice(forms, 3)) if toxic else words)

    train = spark.createDataFrame([(text(i % 4 == 0, rude[:10]), int(i % 4 == 0)) for i in range(900)], "text string, toxic int")
    model = toxicity.fit(train)
    held = spark.createDataFrame([(text(i % 2 == 0, rude[6:12]), int(i % 2 == 0)) for i in range(200)], "text string, toxic int")
    scores = held.select((toxicity.score(model, F.col("text")) >= 0.3).cast("int").alias("p"), "toxic").collect()
    assert np.mean([r["p"] == r["toxic"] for r in scores]) > 0.95
    assert all(0 <= r[0] <= 1 for r in odd_documents.select(toxicity.score(model, F.col("text"))).collect())
    alone = toxicity.fit(train.filter("toxic = 0"))
    assert odd_documents.select(toxicity.score(alone, F.col("text")).alias("s")).filter("s > 0.1").count() == 0


def test_language_model_counts_and_scores(spark, documents, odd_documents):
    rng = np.random.default_rng(6)
    vocabulary = ["".join(rng.choice(list("aeiou"), 3)) + w for w in ("tan", "lor", "mis", "pek") for _ in range(30)]
    docs = documents([(i, " ".join(rng.choice(vocabulary, 40)), "a") for i in range(100, 300)]).unionByName(odd_documents)
    scored = language_model.score(docs, "doc_id % 5 <> 0").collect()
    counts = Counter(w for r in docs.collect() if r["doc_id"] is None or r["doc_id"] % 5 for w in language_model.words_of((r["text"] or "").encode()))
    total, distinct = sum(counts.values()), len(counts)
    wanted = Counter()
    for r in docs.collect():
        words = language_model.words_of((r["text"] or "").encode())
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        wanted[r["doc_id"], len(words), sum(counts[w] > 0 for w in words), round(base, 3)] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in scored) == wanted
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in scored)


def priced(texts, learnt, weights=None):
    """Bits of each text when ``learnt`` were learnt, without Spark."""
    grams, begins = language_model.grams_of(texts)
    keys, at = np.unique(np.r_[grams, language_model.grams_of(learnt)[0]], return_inverse=True)
    times = np.bincount(at[len(grams):], minlength=len(keys))
    near = language_model.NearContexts(*(np.array(x) for x in zip(*near_counts(keys, times).items())))
    weights = np.full((language_model.GATES, language_model.REACH), 0.3) if weights is None else weights
    right = np.arange(language_model.GATES * language_model.STEPS, dtype=float)
    bits = language_model.bits_needed(*language_model.predictions(keys, times, near, spared=False), weights, right)
    return np.add.reduceat(bits[at[:len(grams)]], begins)


def near_counts(grams, times):
    counts = Counter()
    for key, n in zip(language_model.near_keys(grams).tolist(), times.tolist()):
        counts[key] += n
    return counts


def test_byte_probabilities_add_up_to_one():
    learnt = [b"ab", b"ba", b"abba"] * 20
    grams = language_model.grams_of([b"ab"])[0]
    assert [g.to_bytes(7, "big") for g in grams.tolist()] == [b"\xff" * 6 + b"a", b"a" + b"\xff" * 5 + b"b", b"ba" + b"\xff" * 5]
    start = priced([b""], learnt)[0]  # the text ends at once
    firsts = [priced([bytes([c])], learnt)[0] - end_after(bytes([c]), learnt) for c in range(255)]
    assert np.isclose(2.0 ** -start + sum(2.0 ** -b for b in firsts), 1)


def end_after(text, learnt):
    """Bits of the end alone."""
    grams = language_model.grams_of([text])[0]
    keys, at = np.unique(np.r_[grams, language_model.grams_of(learnt)[0]], return_inverse=True)
    times = np.bincount(at[len(grams):], minlength=len(keys))
    near = language_model.NearContexts(*(np.array(x) for x in zip(*near_counts(keys, times).items())))
    weights = np.full((language_model.GATES, language_model.REACH), 0.3)
    right = np.arange(language_model.GATES * language_model.STEPS, dtype=float)
    return language_model.bits_needed(*language_model.predictions(keys, times, near, spared=False), weights, right)[at[len(grams) - 1]]


def test_texts_cost_the_same_in_any_company():
    learnt, texts = [b"stone", b"stones", b"tones"], [b"stone", b"tone", b"stone", b"one"]
    assert np.allclose(priced(texts, learnt), [priced([t], learnt)[0] for t in texts])


def test_word_order_changes_the_score(documents, monkeypatch):
    learnt = [(i, "red fox ate old hen " * 3 + "and then", "a") for i in range(1, 40)]
    docs = documents([*learnt, (100, "red fox ate old hen", "a"), (200, "hen ate red old fox", "a")])
    rows = language_model.score(docs, "doc_id < 100").collect()
    scores = {r["doc_id"]: r["score"] for r in rows}
    assert scores[100] > scores[200] + 1
    held = [r for r in rows if not r["learnt"]]
    bits = -sum(r["score"] for r in held) / np.log10(2)
    assert all(np.isclose(r["total_bits_per_byte"], bits / sum(r["n_bytes"] for r in held)) for r in held)
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", 20)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 2)
    joined = {r["doc_id"]: r["score"] for r in language_model.score(docs, "doc_id < 100").collect()}
    assert all(np.isclose(joined[i], scores[i]) for i in scores)


def test_contexts_never_share_counts():
    grams = np.unique(np.random.default_rng(7).integers(0, 1 << 56, 500_000))
    learnt = (np.arange(len(grams)) % 2).astype(np.int64)
    keys, at = np.unique(language_model.near_keys(grams), return_inverse=True)
    near = language_model.NearContexts(keys, np.bincount(at, learnt).astype(np.int64))
    gates = language_model.predictions(grams, learnt, near, spared=False)[1][:len(grams)]
    known = sum(np.isin(grams >> 8 * k, grams[learnt > 0] >> 8 * k).astype(int) for k in range(1, 7))
    assert (gates == known).all()


def test_every_text_is_learnt(documents):
    docs = documents([(i, f"text {i * i}", "a") for i in range(4000)] + [(4000, "ein seltener Satz", "b")])
    rows = docs.selectExpr("cast(text as binary) text", "doc_id % 5 <> 1 learnt")
    wanted = {True: Counter(), False: Counter()}
    for text, learnt in rows.collect():
        wanted[learnt].update(language_model.grams_of([bytes(text)])[0].tolist())
    counted = language_model.count_grams(rows).collect()
    assert {r["gram"]: r["learnt"] for r in counted if r["learnt"]} == wanted[True]
    assert {r["gram"]: r["others"] for r in counted if r["others"]} == wanted[False]


def test_empty_tables(documents):
    none = documents([]).limit(0)
    assert similarity.link_similar(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert language_model.score(none, "true").count() == 0
    assert pseudonyms.pseudonymise(none, "k").count() == 0


def test_wide_sketches_tell_long_texts_apart():
    """Sketches of long texts rule out pairs well below the threshold and never a similar one, also of unequal sizes."""
    import numpy as np

    elements = np.random.default_rng(1).integers(0, 1 << 63, 12_000, dtype=np.uint64)
    allow = lambda a, b: similarity._wide_sketches_allow(similarity.wide_sketch(a), similarity.wide_sketch(b), 0.8)
    assert allow(elements[:5000], elements[500:5500])  # 4500 of 5500
    assert allow(elements[:5000], elements[:4000]) and allow(elements[:4000], elements[:5000])  # 4000 of 5000
    assert not allow(elements[:5000], elements[1000:6000])  # 4000 of 6000
    assert not allow(elements[:5000], elements[:3000])  # 3000 of 5000
    assert similarity.wide_sketch(elements[:0])[:8] == bytes(8)


def test_near_copies_are_joined_by_few_links(documents, monkeypatch):
    """In a cluster of near copies the links found grow with its texts, not with their pairs."""
    words = [f"w{i}" for i in range(300)]
    docs = documents([(i, " ".join([*words[:i], f"own{i}", *words[i + 1:]]), "a") for i in range(120)])
    links, label = [], similarity.component_labels
    monkeypatch.setattr(similarity, "component_labels", lambda pairs: (links.append(pairs.count()), label(pairs))[1])
    assert {r["component_id"] for r in similarity.link_similar(docs, words=3, threshold=0.9).collect()} == {0}
    assert max(links[1:]) <= 3 * 120
