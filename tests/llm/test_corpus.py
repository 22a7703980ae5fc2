"""Corpus operators against brute force, exact round trips and held-out rows. All texts here are made up for the tests."""

import pickle
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ketframe.llm import decontamination, languages, main_text, mixing, near_duplicates, neighbours, quality, token_counts, token_files
from ketframe.llm.common import tokenizer_file
from ketframe.llm.components import connected_components

ODD = [None, "", " \n\t", "one", "It's aaa aaaaa. ÉTÉ été", "a<|endoftext|>b <|startoftext|>", "x\x1cy z w", "İstanbul 漢字 🎉 12345", "word " * 30_000]


def prose(n, seed, syllables=("ta", "re", "mi", "so", "lu", "ken", "dor", "vi")):
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with odd and repeated texts, and columns whose names the operators use themselves."""
    texts = ODD + ["one"] + [prose(80, i) for i in range(30)]
    rows = [(i, t, "en", "web" if i % 3 else None, 7, "x") for i, t in enumerate(texts)] + [(5, ODD[5], "en", "web", 7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, fingerprint string")


def library_ids(text):
    return Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode()).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs):
    got = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        n = len(library_ids(texts[r["doc_id"]]))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len((texts[r["doc_id"]] or "").encode()), n, n > 2048)


def test_token_files_give_back_every_id_in_order(spark, docs, scratch):
    token_files.write_tokens(docs, f"{scratch}/tokens", tokenizer_file("word_bpe_49k.json"), end_id=1, block_docs=4)
    got = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r["position"])
    texts, start = {r["doc_id"]: r["text"] for r in docs.collect()}, 0
    assert [r["doc_id"] for r in got] == sorted(r["doc_id"] for r in docs.collect())
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == [*library_ids(texts[r["doc_id"]]), 1] and (r["start"], r["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_bit_planes_find_the_pairs_of_brute_force():
    rng = np.random.default_rng(3)
    groups = []
    for size in (300, 66, 64, 3, 2):
        g = np.repeat(rng.integers(0, 2**63, 1, dtype=np.uint64), size)
        for _ in range(3):
            g = g ^ (np.uint64(1) << rng.integers(0, 64, size, dtype=np.uint64))
        groups.append(np.unique(g))
    groups.sort(key=len, reverse=True)
    v = np.concatenate(groups)
    a, b = near_duplicates.close_pairs(v, np.array([len(g) for g in groups]), 2)
    i, j = np.where(np.triu(np.bitwise_count(v[:, None] ^ v) <= 2, 1))
    assert set(zip(a.tolist(), b.tolist())) == set(zip(i.tolist(), j.tolist()))


def test_links_are_complete_when_groups_are_cut_into_slices(spark):
    base = 0x0123456789ABCDEF
    values = sorted({base ^ (1 << i) for i in range(60)} | {base})
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = near_duplicates.fingerprint_links(df, slice_size=7)
    assert {r["root"] for r in connected_components(links).collect()} == {values[0]}


def test_copy_groups(docs):
    got = near_duplicates.near_duplicate_groups(docs).collect()
    group = {r["doc_id"]: r["component_id"] for r in got}
    assert len(got) == docs.count()
    assert group[0] == group[1] == group[2] == 0 and group[9] == group[3] == 3
    assert {r["fingerprint"] for r in got if r["doc_id"] < 3} == {"0" * 16}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7), (None, 1)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_mixture_reaches_target_weights_and_is_repeatable(spark):
    rows = [(i, "word", "big" if i % 10 else "small", 1) for i in range(20_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _n int").drop("_n")
    got = mixing.mix(df, weights={"big": 0.5, "small": 0.5}).collect()
    share = Counter(r["source"] for r in got)
    assert abs(share["small"] / len(got) - 0.5) < 0.02 and abs(len(got) - 20_000) < 600
    again = Counter((r["doc_id"], r["copy"]) for r in mixing.mix(df, weights={"big": 0.5, "small": 0.5}).collect())
    assert again == Counter((r["doc_id"], r["copy"]) for r in got)
    assert mixing.mix(df.limit(0)).count() == 0


def test_benchmark_passages_are_found_and_clean_texts_left(spark):
    item = prose(40, 99)
    words = item.split()
    edited = " ".join(words[:20] + ["changed"] + words[21:])
    texts = [prose(50, 1) + " " + item + " " + prose(50, 2), item.upper().replace(" ", ", "), prose(100, 3), None, "", edited[:60]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in decontamination.with_leaks(df, bench).collect()}
    assert got == {0: [7], 1: [7], 2: [], 3: [], 4: [], 5: []}
    assert all(not r["leaks"] for r in decontamination.with_leaks(df, bench.limit(0)).collect())


def test_documents_shorter_than_a_benchmark_item_are_compared_whole():
    words = prose(59, 98).split()
    finder = decontamination.LeakFinder([(7, " ".join(words))], 5, 16, 0.8)
    [[(item, first, n, alike)], far] = finder.find([" ".join(words[:-2]), " ".join(words[:40])])
    assert (item, first, n, far) == (7, 0, 57, []) and alike == pytest.approx(53 / 55)


def test_index_finds_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(5)
    stored, q = rng.integers(0, 2**63, 200, dtype=np.uint64), None
    q = stored[:50].copy()
    for _ in range(16):
        q ^= np.uint64(1) << rng.integers(0, 64, 50, dtype=np.uint64)
    a, b = decontamination.HammingIndex(stored, 16).search(q)
    i, j = np.where(np.bitwise_count(q[:, None] ^ stored) <= 16)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(i.tolist(), j.tolist())) and len(a) >= 50


def test_quality_keeps_plain_texts_and_drops_bad_ones(spark):
    good = [prose(60, i) for i in range(150)]
    bad = [" ".join(w + "$$$" for w in prose(60, i).split()) for i in range(500, 530)] + [prose(30, i) + " you stupid idiot " + prose(30, i + 1) for i in range(600, 630)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None, ""])], "doc_id int, text string")
    scored = {r["doc_id"]: r["bad"] for r in quality.with_quality(df, quality.train_quality(df)).collect()}
    assert sum(scored[i] >= 0.5 for i in range(150)) <= 1
    assert sum(scored[i] >= 0.5 for i in range(150, 210)) >= 57
    assert quality.with_quality(df.limit(0), quality.train_quality(df.limit(0))).count() == 0


def test_abuse_is_learned_in_any_language(spark):
    """The words of abuse are made up for the test."""
    abuse, r = ["grumpfel", "schnodrig", "vaurienne", "canallote", "zopenco"], random.Random(2)
    texts = [prose(60, i) + (" " + " ".join(r.sample(abuse, 3)) if i % 8 == 0 else "") for i in range(320)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(160)], "doc_id long, toxic int")
    words = quality.abusive_words(df, labels)
    assert words >= {w.encode() for w in abuse}
    scored = {x["doc_id"]: x["bad"] for x in quality.with_quality(df, quality.train_quality(df, abusive=words)).collect()}
    assert sum(scored[i] >= 0.5 for i in range(160, 320, 8)) >= 19
    assert sum(scored[i] >= 0.5 for i in range(320) if i % 8) <= 3


def test_languages_on_held_out_texts(spark):
    sounds = {"en": ("the", "ing", "wh", "and"), "de": ("sch", "ung", "ein", "ich"), "fr": ("eau", "oi", "que", "ai"), "es": ("cion", "ado", "os", "ll")}
    make = lambda seed: [(lang, prose(40, seed + i, s)) for lang, s in sounds.items() for i in range(40)]
    model = languages.train_languages(spark.createDataFrame([*make(0), (None, "x"), ("en", None)], "lang string, text string"))
    got = languages.identify(spark.createDataFrame([*make(1000), ("-", None), ("-", "12 !")], "lang string, text string"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got[:-2]]) > 0.97
    assert [(r["lang_pred"], r["score"]) for r in got[-2:]] == [("und", 0.0)] * 2


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((6000, 16))
    x[10:40] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7000, None), (7050, [0.0] * 16), (7100, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(df, F.col("vec_id") % 50 == 0, slice_rows=2500, slice_queries=70).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for q in range(0, 6000, 50):
        s = unit @ unit[q]
        s[q] = -2
        hits += len(set(np.lexsort((np.arange(6000), -s.round(12)))[:5].tolist()) & set(got[q].values()))
    assert len(got) == 120 and hits / 600 >= 0.9


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title><script>var t="</p>";</script></head><body><nav><a>Home</a></nav><div class="cookie-notice">We use cookies</div>'
            "<article><h1>A &amp; B %d</h1><p>One<br>two\n three<p>Four &lt;b&gt;</p></article><div class='comments'><p>First!</p></div><footer>c</footer>")
    plain = "<body><div><p>Join our club today</p></div><div><p>Story number %d</p></div></body>"
    rows = [(1, "http://a.x/1", page % 1), (2, "http://a.x/2", page % 2), *[(i, f"http://b.x/{i}", plain % i) for i in range(3, 7)], (7, None, None), (8, "?", "")]
    got = {r["page_id"]: r for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1]["text"] == "A & B 1\nOne two three\nFour <b>" and got[1]["n_chars"] == len(got[1]["text"])
    assert [got[i]["text"] for i in range(3, 9)] == [f"Story number {i}" for i in range(3, 7)] + ["", ""]


def texts_of(spark, pages):
    rows = [(i, f"http://a.x/{i}", html) for i, html in enumerate(pages)]
    got = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(got, key=lambda r: r["page_id"])]


def test_page_slots_decide_inside_and_outside_articles(spark):
    notice = "<body><article><p>Story %d</p><p>All rights reserved</p></article></body>"
    assert texts_of(spark, [notice % i for i in range(6)]) == [f"Story {i}" for i in range(6)]
    teaser = "<body><div><p>Long story %d</p></div><article><p>Read our best of</p></article></body>"
    assert texts_of(spark, [teaser % i for i in range(6)]) == [f"Long story {i}" for i in range(6)]


def test_articles_that_a_host_repeats_with_small_changes_stay(spark):
    story = "\n".join(prose(20, i) for i in range(4))
    body = "".join(f"<p>{line}</p>" for line in story.split("\n"))
    for page in ("<body><ul><li>News</li></ul><article>" + body + "<p>Updated on day %d</p></article></body>",
                 "<body><ul><li>News</li></ul><div>" + body + "<p>Updated on day %d</p></div></body>"):
        assert texts_of(spark, [page % i for i in range(6)]) == [f"{story}\nUpdated on day {i}" for i in range(6)]


def test_element_names_do_not_hide_the_story(spark):
    page = '<body><article class="post category-social"><div class="elementor-widget-container"><p>A long story, number %d</p><div class="ad">Buy %d</div></div></article></body>'
    assert texts_of(spark, [page % (i, i) for i in range(6)]) == [f"A long story, number {i}" for i in range(6)]
    assert texts_of(spark, [page % (1, 1)]) == ["A long story, number 1"]


def test_varying_side_columns_and_comment_threads_go_whatever_their_names(spark):
    stories = ["\n".join(prose(30, 10 * i + j) for j in range(4)) for i in range(6)]
    links = ["".join(f'<li><a href="/{i}{j}">{prose(4, 100 + 10 * i + j)}</a></li>' for j in range(5)) for i in range(6)]
    # made-up readers' comments
    comments = ["".join(f"<div><p>Reader {i}{j}</p><p>{prose(12, 200 + 10 * i + j)}</p></div>" for j in range(2 + i % 3)) for i in range(6)]
    for tag in ("article", "div"):
        pages = [f'<body><{tag}>{"".join(f"<p>{x}</p>" for x in stories[i].splitlines())}</{tag}><div class="b2"><ul>{links[i]}</ul></div>'
                 f'<div class="b3">{comments[i]}</div></body>' for i in range(6)]
        assert texts_of(spark, pages) == stories


def test_links_and_interviews_within_a_story_stay(spark):
    stories = [[prose(30, 300 + 10 * i + j) for j in range(6)] for i in range(6)]
    page = ("<body><div><p>%s</p><p>%s</p><div><div><p>Who?</p><p>%s</p></div><div><p>Why?</p><p>%s</p></div></div><p>%s</p><p>%s</p>"
            "<ul><li><a>Source one</a></li><li><a>Source two %d</a></li><li><a>Source three %d</a></li></ul></div></body>")
    got = texts_of(spark, [page % (*s, i, i) for i, s in enumerate(stories)])
    for i, (text, s) in enumerate(zip(got, stories)):
        assert set(s) | {f"Source two {i}", f"Source three {i}"} <= set(text.split("\n"))


def test_each_layout_of_a_host_has_its_own_template(spark):
    layouts = ['<body><div class="top"><p>News of the day</p></div><div class="text"><p>Story %d</p></div></body>',
               '<body><div class="text"><p>Story %d</p></div><table><tr><td>Shop</td></tr></table></body>',
               '<body><section><p>Club</p></section><div class="text"><p>Story %d</p></div></body>']
    assert texts_of(spark, [layouts[i % 3] % i for i in range(15)]) == [f"Story {i}" for i in range(15)]


def test_fingerprint_follows_its_definition():
    words = prose(50, 4).lower().split()
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    assert near_duplicates.fingerprint(prose(50, 4).encode()) == want
    assert near_duplicates.fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", 42)
