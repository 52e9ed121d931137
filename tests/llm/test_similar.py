"""MinHash groups and phrases against brute force, on small odd rows."""

import random
import re
from collections import Counter

import pytest

from sheaf.llm import minhash, phrases
from sheaf.llm.components import connected_components
from sheaf.llm.words import PART, WordReader

RNG = random.Random(3)
VOCABULARY = [f"w{i}" for i in range(300)] + ["É", "B"]
LONG = " ".join(RNG.choices(VOCABULARY, k=6000))


def edited(text, share):
    return " ".join(f"new{i}" if RNG.random() < share else w for i, w in enumerate(text.split()))


def sets_of(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_of(rows, percent):
    """Smallest reachable key of each row, by comparing all pairs."""
    sets = [sets_of(text) for _, text in rows]
    group = [key for key, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b) > 0:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {key: (len(s), g) for (key, _), s, g in zip(rows, sets, group)}


@pytest.mark.parametrize("crowd", [2, 32])
def test_similar_documents(spark, crowd):
    base = " ".join(RNG.choices(VOCABULARY, k=400))
    texts = ["", " \n", "one two", "One  TWO", "É one", "é one", LONG, edited(LONG, 0.01), base, base.upper()]
    texts += [edited(base, share) for share in (0.005, 0.01, 0.02, 0.03, 0.05) for _ in range(8)]
    rows = list(enumerate(texts, 1))
    RNG.shuffle(rows)
    given = [(k, t, k) for k, t in rows] + [(rows[0][0], rows[0][1], 0), (None, base, 0), (98, None, 0)]
    docs = spark.createDataFrame(given, "doc_id long, text string, n long").repartition(4)
    found = minhash.near_duplicates(docs, percent=85, crowd=crowd).collect()
    assert len(found) == len(given)
    want = groups_of(rows, 85) | {98: (0, 98)}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert [r.component_id for r in found if r.doc_id is None] == [want[9][1]]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_within_one_crowded_band(spark):
    """All texts share a passage and one band: what the hub does not link, shared differences must find."""
    passage = " ".join(RNG.choices(VOCABULARY, k=300))
    families = [f"{passage} " + " ".join(RNG.choices(VOCABULARY, k=RNG.randint(80, 250))) for _ in range(12)]
    rows = list(enumerate((edited(text, share) for text in families for share in (0.002, 0.004, 0.006, 0.02)), 1))
    want = groups_of(rows, 85)
    members = spark.createDataFrame([(key, size, 0) for key, (size, _) in want.items()], "node long, n long, band long")
    links = minhash._links(members, spark.createDataFrame(rows, "id long, text string"), 5, 85, crowd=1)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert len(set(found.values())) > 5
    assert {key: found.get(key, key) for key, _ in rows} == {key: group for key, (_, group) in want.items()}


def test_words_of_very_long_texts():
    text = (b"Word " * (PART // 4) + b"x" * (2 * PART) + b" end. next").replace(b"Word Word", b"A\tb", 3)
    words = WordReader(b" \t", b".\n").read([b"", b"lone", text, b"\n"])
    want = [b"lone", *re.split(rb"[ \t.]+", text.lower())]
    assert [words.bytes_at(i) for i in range(len(want))] == want and len(words.hashes) == len(want)
    assert len(set(words.hashes.tolist())) == len(set(want))
    assert words.text.tolist() == [1] + [2] * (len(want) - 1)
    assert words.piece[-1] == words.piece[-2] + 1 and words.piece[1] == words.piece[-2]


def test_members_of_overlapping_crowds_are_compared_with_one_model(spark, monkeypatch):
    compared, real = [], minhash._with_texts

    def counting(pairs, docs):
        if "group" in pairs.columns:
            compared.append((pairs.count(), pairs.select("a").distinct().count()))
        return real(pairs, docs)

    monkeypatch.setattr(minhash, "_with_texts", counting)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(f"v{n}" if i in (n % 30, 30 + n % 29) else w for i, w in enumerate(words)) for n in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert minhash.near_duplicates(docs, percent=85, crowd=4).where("kept").count() == len(texts)
    [(pairs, members)] = compared
    assert members > 60 and pairs < 1.5 * members


def counted(rows, least, top):
    """Phrases by counting all of them."""
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = [w for w in re.split(rb"[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {
            q[i : i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
            if 100 * b >= 80 * own[q[i : i + k]]
        }
        ranked = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * own[p] // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -own[p], b" ".join(p), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least,top", [(2, 3), (2, 40), (3, 10_000)])
def test_phrases(spark, least, top):
    few = VOCABULARY[-12:]
    texts = [" ".join(RNG.choices(few, k=40)) + RNG.choice([".", "!\n"]) + " fixed words Stay together" for _ in range(60)]
    rows = [(RNG.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("en", ""), ("fr", "x"), ("en", LONG)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long").repartition(3)
    found = phrases.collocations(docs, least=least, top=top)
    assert sorted(tuple(r) for r in found.collect()) == counted(rows, least, top)


def test_phrases_to_grow_are_sought_once_a_round(spark, monkeypatch):
    calls = Counter()

    def counting(name):
        real = getattr(phrases, name)
        monkeypatch.setattr(phrases, name, lambda *given: calls.update([name]) or real(*given))

    counting("_scored")
    counting("_to_grow")
    rows = [("en", " ".join(RNG.choices(VOCABULARY[:12], k=40))) for _ in range(60)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=2, top=3)
    assert sorted(tuple(r) for r in found.collect()) == counted(rows, 2, 3)
    assert calls["_to_grow"] == calls["_scored"] > 1


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
