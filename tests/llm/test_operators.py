"""Each operator against a brute-force version, a library or an exact round trip, on small odd rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sheaf.llm import bpe, chat, components, decontaminate, exact, html, jobs, lines, passages, secrets, simhash
from sheaf.tables.layout import bucket_count

LONG = "".join(f"word{i * i % 977} " for i in range(4000))
TEXTS = [None, "", " ", "A b c d", "a B c d", "É a b c", "x", LONG, LONG, "lead " + LONG[500:9000] + " tail", "a " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULL and repeated keys, and further columns named like the operators' own."""
    keys = [None, *range(1, len(TEXTS))]
    rows = [(k, t, "x", 1) for k, t in zip(keys, TEXTS)] + [(3, "A b c d", "y", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, print string, id int").repartition(3)


@pytest.fixture(scope="module")
def given(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


def texts_of(df):
    return [(r[0], r[1] or "") for r in df.select("doc_id", "text").collect()]


def lower(text):
    return text.encode().lower().decode()


def test_exact_duplicates(spark, docs):
    index = exact.DigestIndex(spark, "digests_of_test", buckets=4)
    rows = index.add(docs).collect()
    groups = defaultdict(list)
    for key, text in texts_of(docs):
        groups[hashlib.sha256(lower(text).encode()).hexdigest()].append(key)
    assert Counter((r.doc_id, r.text_sha256) for r in rows) == Counter(
        (k, d) for d, ks in groups.items() for k in ks
    )
    for r in rows:
        own = groups[r.text_sha256]
        assert r.group_size == len(own)
        assert r.keep_id == max((k for k in own if k is not None), default=None)
        assert r.kept == (r.doc_id == r.keep_id)
    # A later batch loses to what the index knows, and only new texts are added to it.
    later = spark.createDataFrame([(99, "A B C D"), (98, "new"), (97, "NEW")], "doc_id long, text string")
    assert {r.doc_id: (r.keep_id, r.kept) for r in index.add(later).collect()} == {
        99: (4, False), 98: (98, True), 97: (98, False)
    }
    assert spark.table("digests_of_test").count() == len(groups) + 1


def test_first_batch_is_merged_with_the_index(spark, docs, monkeypatch):
    plans, append = [], exact.DigestIndex._append

    def spy(self, fresh):
        plans.append(fresh._jdf.queryExecution().executedPlan().toString())
        append(self, fresh)

    monkeypatch.setattr(exact.DigestIndex, "_append", spy)
    exact.DigestIndex(spark, "digests_of_first_batch", buckets=4).add(docs)
    assert re.search(r"SortMergeJoin .*LeftAnti", plans[-1]) and "Bucketed: true" in plans[-1]


def test_index_is_laid_out_for_its_size(spark, docs, monkeypatch):
    monkeypatch.setattr(exact, "bucket_count", lambda n, least: bucket_count(n, rows_each=3, least=2))
    exact.DigestIndex(spark, "digests_by_size").add(docs)
    assert docs.count() == 12 and exact.DigestIndex(spark, "digests_by_size")._stored_buckets() == 4
    # A later batch keeps to the table's layout, whatever it asks for.
    exact.DigestIndex(spark, "digests_by_size", buckets=64).add(docs)
    assert spark.table("digests_by_size").groupBy("digest").count().rdd.getNumPartitions() == 4


def test_passages(docs, given):
    for df in (docs, given, given.limit(0)):
        rows = [(k, t.encode()) for k, t in texts_of(df)]
        seen = Counter(t[i : i + 400] for _, t in rows for i in range(len(t) - 399))
        expected = Counter()
        for key, text in rows:
            gone = np.zeros(len(text), bool)
            for i in range(len(text) - 399):
                if seen[text[i : i + 400]] > 1:
                    gone[i : i + 400] = True
            runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
            expected[key, len(text), np.frombuffer(text, np.uint8)[~gone].tobytes(), runs] += 1
        found = passages.remove_repeats(df).collect()
        assert Counter((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in found) == expected


def test_crowded_seed_is_compared_window_by_window(given, monkeypatch):
    plain = Counter((r.doc_id, bytes(r.kept)) for r in passages.remove_repeats(given).collect())
    monkeypatch.setattr(passages, "CROWD", 1)
    assert Counter((r.doc_id, bytes(r.kept)) for r in passages.remove_repeats(given).collect()) == plain


def test_secrets(spark):
    # Made-up credentials in the forms that the rules look for.
    key = "AKIA" + "A1B2C3D4E5F6G7H8"
    texts = [None, "", f"PassWord = 'abcdefghijkl' {key}", "secret: token: abcdefghijklmnop", "é api_key=0123456789abcdef0", "tokens: none"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = {r.n: [tuple(s) for s in r.s] for r in df.select("n", secrets.find_secrets(F.col("text")).alias("s")).collect()}
    assert found[2] == [("assign", 0, 24), ("access", 26, 46)]
    assert found[4] == [("assign", 2, 27), ("hex", 10, 27)]
    assert not (found[0] or found[1] or found[3] or found[5])
    assert secrets.trigram_query(r"[0-9a-f]+") == []
    assert secrets.trigram_query("AKIA[A-Z]+") == [[frozenset({b"aki", b"kia"})]]


def test_secrets_equal_a_full_scan(given):
    rows = given.select("text", secrets.find_secrets(F.col("text")).alias("s")).collect()
    for r in rows:
        expected = sorted(
            (m.start(), k, m.end())
            for k, rule in enumerate(secrets.RULES)
            for m in re.finditer(rule.pattern, r.text, re.ASCII)
            if len(m[rule.group]) >= rule.least
        )
        assert [(s.start, s.end) for s in r.s] == [(a, b) for a, _, b in expected]


def test_bpe_equals_the_library(spark, given):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.vocabulary(spark, path)
    odd = [None, "", "  ", "aaaaaaaaa" * 40, "it's 12½ ΣΑΣ İ \x1c\x85", "a<|endoftext|>B <|ENDOFTEXT|>", "é 漢字😀"]
    df = given.select("text").unionByName(spark.createDataFrame([(t,) for t in odd], "text string"))
    ids = df.select("text", bpe.encode(F.col("text"), own).alias("ids"))
    for r in ids.select("*", bpe.decode(F.col("ids"), own).alias("back")).collect():
        expected = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        assert r.back == library.decode(expected, skip_special_tokens=False)


def test_encoding_and_decoding_share_a_worker(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = bpe.vocabulary(spark, path)
    both = docs.select("text", bpe.encode_and_decode(F.col("text"), own).alias("r"))
    for r in both.collect():
        assert r.r.ids == b"".join(own.encode([r.text or ""])) and r.r.text == own.decode(r.r.ids)
    plan = jobs.encode_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_components(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(400, 440)]
    low = {x: x for p in pairs for x in p}
    for _ in low:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    found = components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted((x, low[x]) for x in linked)


@pytest.mark.parametrize("crowd", [2000, 1])
def test_near_duplicates(spark, crowd):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 12)]
    prints = sorted({b ^ sum(1 << int(i) for i in set(rng.integers(0, 63, 3))) for b in base for _ in range(9)} | set(base))
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, print long")
    expected = {
        (i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    }
    assert {(r.node, r.node2) for r in simhash._links(nodes, 3, crowd).collect()} == expected


def test_fingerprints(spark, docs):
    import xxhash

    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in found) == Counter((k, fingerprint(t)) for k, t in texts_of(docs))
    by_key = {r.doc_id: r.component_id for r in found}
    assert by_key[3] == by_key[4] == 3 and by_key[7] == by_key[8] == 7


def test_repeated_row_leaves_near_duplicates_once(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG), (3, "a b c d"), (3, "a b c d"), (4, "w x y z"), (None, "n o p")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    assert Counter(map(tuple, kept)) == Counter({(1, LONG), (3, "a b c d"), (4, "w x y z"), (None, "n o p")})


def test_contamination(spark, docs):
    items = [(1, "a b c"), (2, "word1 word4"), (3, None), (4, "..."), (5, " ".join(LONG.split()[40:65])), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows = defaultdict(set)
    for key, text in items:
        for i in range(max(1, len(cut(text)) - 9) if cut(text) else 0):
            windows[tuple(cut(text)[i : i + 10])].add(key)
    expected = Counter()
    for key, text in texts_of(docs):
        words, hit, found = cut(text), set(), set()
        for gram, own in windows.items():
            for i in range(len(words) - len(gram) + 1):
                if tuple(words[i : i + len(gram)]) == gram:
                    hit.update(range(i, i + len(gram)))
                    found |= own
        expected[key, len(words), len(hit), tuple(sorted(str(x) for x in found - {None}))] += 1
    rows = decontaminate.contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in rows) == expected
    assert {r.n_hit for r in decontaminate.contamination(docs, benchmark.limit(0)).collect()} == {0}


def test_repeated_lines(spark, docs):
    run = "\n".join(" ".join(f"{w}{i}" for i in range(20)) for w in "abc")
    rows = [(1, f"head\n{run}\nend"), (2, f"{run}\nother"), (3, "short\nline"), (4, "short\nline"), (5, None), (6, f"{run}\n{run}")]
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("other", 3), 3: ("short\nline", 0), 4: ("short\nline", 0), 5: (None, 0), 6: ("", 6)}
    assert lines.remove_repeated_lines(docs).count() == docs.count()


def test_repeated_lines_are_removed_to_their_end(spark):
    rng = np.random.default_rng(7)
    pool = [" ".join(f"w{i}" for _ in range(n)) for i, n in enumerate([0, 0, 3, 8, 15, 20, 30, 49, 50, 60])]
    rows = [(1, f"{pool[9]}\n{pool[6]}"), (2, f"{pool[9]}\n{pool[6]}")]
    rows += [(k, "\n".join(pool[i] for i in rng.integers(0, 10, rng.integers(1, 9)))) for k in range(3, 60)]
    seen, expected = set(), {}
    for key, text in rows:
        own, gone = text.split("\n"), set()
        for first in range(len(own)):
            for last in range(first, len(own)):
                run = "\n".join(own[first : last + 1])
                if len(run.split()) >= 50:
                    gone |= set(range(first, last + 1)) if run in seen else set()
                    seen.add(run)
        expected[key] = ("\n".join(x for i, x in enumerate(own) if i not in gone), len(gone))
    assert expected[2] == ("", 2)
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == expected


def test_chats_round_trip(spark):
    # Made-up turns that hold the format's own control strings.
    texts = ["<|end|>\n", "\\<|+|>", None, "", "<", "|>\\", "<|role=user|>", "plain é😀"]
    turns = [(1, i, r, t) for i, t in enumerate(texts) for r in ("end" if i == 3 else "assistant" if i % 3 else "user",)]
    turns += [(2, 0, None, "x"), (2, 0, None, "x"), (None, None, "a|b\\", "y")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    rows = chat.format_chats(df).select(
        "conv_id", chat.parse_chats(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    back = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in rows.collect()}
    own = [(r, t or "") for c, _, r, t in turns if c == 1]
    assert back[1] == (own, "".join(t for r, t in own if r == "assistant"))
    assert back[2] == ([("", "x")] * 2, "") and back[None] == ([("a|b\\", "y")], "")


def test_main_text():
    page = """<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class="sidebar">side</div>
    <article><h1>Head &amp; line</h1><p><b>One  two<br><p>Three.</p><form>f</form><div class=comments>no</div></article><footer>x</footer>"""
    assert html.main_text(page) == "Head & line\nOne two\nThree."
    plain = "<div class=menu>a</div><div><h2>T</h2><p>Long text, here; and more of it.<p>Two</div><script>x</script>"
    assert html.main_text(plain) == "T\nLong text, here; and more of it.\nTwo"
    assert html.main_text("") == html.main_text("<p") == ""


def test_hidden_elements_without_an_end_tag():
    article = "<article><p>One.</p><p>Two.</p></article>"
    for page in (
        f"<head><title>T</title><body>{article}",
        f"<head><title>T</title><style>p {{}}</style>{article}",
        f"<head><title>T<body>{article}",
        f"<body><svg viewBox='0 0 1 1'/>{article}<svg><text>x</text></svg>",
        f"<body><svg><text>x</text>{article}<svg></svg>",
        f"<body><select><option>x<option>y{article}",
        f"<body>{article}<script>x",
    ):
        assert html.main_text(page) == "One.\nTwo.", page
    assert html.main_text("<p>One <svg><svg><text>x</text></svg>y</svg><p>Two") == "One\nTwo"


def test_names_of_surroundings_do_not_hide_the_article():
    text = "<p>One, with some text.</p><p>Two.</p>"
    for page in (
        f"<div class='layout has-sidebar'><article>{text}</article></div>",
        f"<div class='layout has-sidebar'>{text}</div>",
        f"<article class='post no-comments'>{text}</article>",
        f"<article class='post share'>{text}</article>",
        f"<div id=widget><div class=sidebar>x</div><main class=search>{text}</main></div>",
        f"<main><h1></h1><div class=widget><article>{text}</article></div></main>",
        f"<article>{text}</article><div class=comments><article>A reader's long answer, longer than all else.</article></div>",
        f"<div class=widget><article>{text}<div class=comments><article>An answer</article></div></article></div>",
        f"<div>{text}</div><div class=related><article>Other</article></div>",
    ):
        assert html.main_text(page) == "One, with some text.\nTwo.", page


def test_lists_of_links_inside_an_article():
    links = "".join(f"<li><a href=/{x}>{x}</a></li>\n" for x in ("News", "Weather", "Sport"))
    text = "<h1><a href=/1>Head</a></h1><p>A long line, with <a href=/2>a link</a> in it.</p><ul><li>One item.<li>Two items.</ul>"
    plain = "Head\nA long line, with a link in it.\nOne item.\nTwo items."
    assert html.main_text(f"<article>{text}<div><ul>{links}<li><a>More</a><ul>{links}</ul></ul></div></article>") == plain
    assert html.main_text(f"<article><ul>{links}</ul></article>") == "News\nWeather\nSport"


def test_toxicity_on_held_out_documents(spark, data_dir):
    rows = jobs.score_toxicity(spark, f"{data_dir}/sf0.1").where("held_out").select("doc_id", "score", "predicted")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    judged = rows.join(labels, "doc_id").toPandas()
    assert ((judged.predicted == judged.toxic).mean() > 0.97) and judged.score.between(0, 1).all()


def test_sources_under_a_heading_stay():
    links = "<li><a href=/a>First title</a></li><li><a href=/b>Second title</a></li>"
    page = f"<article><p>A long line, with text.</p><h2>Sources</h2><ul>{links}</ul></article>"
    assert html.main_text(page) == "A long line, with text.\nSources\nFirst title\nSecond title"


@pytest.mark.parametrize("tag", ['p class="a""', "p title=it's", 'p class="a', 'p "', "p a='x>y'", 'p a = "x>y"'])
def test_stray_quotes_in_a_tag_hide_no_text(tag):
    assert html.main_text(f"<article><{tag}>One.</p><p>Two.</p></article>") == "One.\nTwo."
