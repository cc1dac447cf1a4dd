"""Language model, license notices, chat format, address rules and articles."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm import articles, chat, language_model, licenses, url_rules


def slow_chance(counts, context: bytes, symbol: int) -> float:
    """Prediction by partial matching for one byte, straight from its definition."""
    ruled_out, chance = set(), 1.0
    for length in range(len(context), -1, -1):
        tail = context[len(context) - length :]
        seen = {s: n for (c, s), n in counts[length].items() if c == tail}
        left = {s: n for s, n in seen.items() if s not in ruled_out}
        if left:
            total = sum(left.values()) + len(left)
            if symbol in left:
                return chance * left[symbol] / total
            chance *= len(left) / total
        ruled_out |= set(seen)
    return chance / (256 - len(ruled_out))


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_lookup_finds_each_key_within_a_few_steps(size):
    rng = np.random.default_rng(size)
    words = np.append(rng.integers(-(1 << 63), 1 << 63, size // 2), [0, -1][: size % 3])
    keys = np.unique(np.append(words, np.arange(size - len(words)) << 8))  # hashes and grams that differ in few bits
    values = rng.normal(size=len(keys))
    table = language_model.Lookup(keys, values)
    wanted = np.concatenate([keys, keys + 1, [0, -1, 7]])
    held = dict(zip(keys.tolist(), values, strict=True))
    found, hit = table.find(wanted)
    assert hit.tolist() == [k in held for k in wanted.tolist()]
    assert found.tolist() == [held.get(k, 0.0) for k in wanted.tolist()]
    assert np.diff(table.starts).max() < 12


def test_byte_model_equals_definition(monkeypatch):
    texts = [b"the cat sat on the mat", b"the dog sat", b"", b"that hat"]
    order = language_model.ORDER
    grams = Counter(g for t in texts for part in language_model.byte_grams(t) for g in part.tolist())
    trie, counts = [], []
    for k in range(order + 1):
        held, named = Counter(), Counter()
        for g, n in grams.items():
            held[g & (256 ** (k + 1) - 1)] += n
            raw = g.to_bytes(order + 1, "big")
            named[raw[order - k : order], raw[order]] += n
        keys = sorted(held)
        trie.append((np.array(keys, np.uint64), np.array([held[g] for g in keys], float)))
        counts.append(named)
    model = language_model.ByteModel(trie)
    for text in (b"the cat", b"zebra", b"", b"a that"):
        stream = b"\xff" * order + text + b"\xff"
        expected = sum(math.log10(slow_chance(counts, stream[i - order : i], stream[i])) for i in range(order, len(stream)))
        assert model.log10(text) == pytest.approx(expected)
        monkeypatch.setattr(language_model, "_SLICE", 3)
        assert model.log10(text) == pytest.approx(expected)
        monkeypatch.undo()


@pytest.mark.parametrize("frequent", [1 << 20, 8])
def test_word_baseline_and_learning(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    rng = random.Random(5)
    vocabulary = ["river", "stone", "Bread", "cloth", "morning", "é"] + [f"rare{i}" for i in range(80)]
    texts = [" ".join(rng.choice(vocabulary[: rng.choice([6, 86])]) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    rows = [*enumerate(texts), (None, None), (3, ""), (4, texts[4])]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    split = [(i, [*(t or "").lower().split(), None], zlib.crc32(str("" if i is None else i).encode()) % 10 == 0) for i, t in rows]
    counts = Counter(w for _, words, out in split if not out for w in words)
    total = sum(counts.values())
    expected = sorted(
        (str(i), out, len(w), sum(counts[x] > 0 for x in w), total,
         round(sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w), 6))
        for i, w, out in split
    )
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    told = sum(r.score for r in found if r.held_out)
    chars = sum(len((t or "").encode()) + 1 for (i, t), (_, _, out) in zip(rows, split, strict=True) if out)
    assert told > chars * math.log10(1 / 27)  # better than any letter being equally likely


@pytest.mark.parametrize("held", [1 << 21, 50, 0])
def test_rare_grams_count_as_well(spark, monkeypatch, held):
    monkeypatch.setattr(language_model, "ENTRIES", held)
    monkeypatch.setattr(language_model, "_BRANCHES", 7)
    texts = ["the cat sat on the mat", "that hat", None, "Zebra é", "the dog sat"] * 3 + ["once: quixotic"]
    found = language_model.score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")).collect()
    learned = [(texts[r.doc_id] or "").lower().encode() for r in found if not r.held_out]
    assert len(learned) < len(found) == len(texts)
    grams = np.concatenate([part for t in learned for part in language_model.byte_grams(t)])
    trie = [np.unique(grams & np.uint64(256 ** (k + 1) - 1), return_counts=True) for k in range(language_model.ORDER + 1)]
    model = language_model.ByteModel([(keys, n.astype(float)) for keys, n in trie])
    for r in found:
        assert r.score == pytest.approx(model.log10((texts[r.doc_id] or "").lower().encode()))


def test_notices_with_and_without_errors(spark):
    rows = [
        (1, "All rights  RESERVED, cc-by; cc by cc by."), (2, "Released undr the MIT licence"), (3, None), (4, ""),
        (5, "gnu general public license " + "word " * 5000 + "General Public-License"), (6, "ccby allrights reserved"),
    ]
    found = {r.doc_id: r for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    exact = {i: [(s.label, s.word) for s in r.spans if s.exact] for i, r in found.items()}
    assert exact == {1: [("reserved", 0), ("cc-by", 3), ("cc-by", 5), ("cc-by", 7)], 2: [], 3: [], 4: [], 5: [("gpl", 1), ("gpl", 5004)], 6: []}
    assert [(s.label, s.edits) for s in found[2].spans] == [("mit", 2)]
    assert (found[3].n_words, found[6].n_words) == (0, 3)


def test_any_edit_within_the_bound_is_found():
    rng = random.Random(6)
    for notice in licenses.NOTICES:
        for _ in range(20):
            letters = list(notice.phrase)
            for _ in range(notice.edits):
                letters[rng.randrange(len(letters))] = rng.choice(["q", "", "zz"[:1]])
            _, spans = licenses.scan(("some words " + "".join(letters) + " more").encode(), (notice,))
            assert spans, "".join(letters)


def test_every_notice_is_found_beside_a_better_one():
    notice = licenses.Notice("mpl", "mozilla public license", 2)
    text = b"mozila publik license, mozilla public license. Mozilla publc license"
    _, spans = licenses.scan(text, (notice,))
    assert [(s["word"], s["edits"]) for s in spans] == [(0, 2), (3, 0), (6, 1)]


def test_chat_round_trip(spark):
    # Made-up turns full of control strings and odd characters.
    parts = ["<|", "|>", "<|end|>", "<|turn|>", "\\", "<\\|", "<", "|", "é", "\n", "😀", "ok", "</s>"]
    rng = random.Random(7)
    rows = [(c, t, rng.choice(["user", "assistant", "tool<|text|>"]), "".join(rng.choices(parts, k=rng.randrange(9))))
            for c in range(40) for t in range(rng.randrange(1, 6))]
    rows += [(99, None, None, None), (None, 1, "assistant", "x"), (None, 1, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    for r in chat.format_conversations(turns).collect():
        mine = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        assert chat.parse(r.formatted) == [(role, text) for _, role, text in mine]
        data = r.formatted.encode()
        learned = [chat.unescape(data[s.start : s.stop].decode()) for s in r.loss]
        assert learned == [text for _, role, text in mine if role == "assistant"]


def test_digests_are_those_of_the_given_turns(spark):
    # Made-up turns; some hold control strings, one is null.
    talks = {
        1: [("user", "hi"), ("assistant", "<|end|> é😀"), ("user", None), ("assistant", "b\\<|")],
        2: [("assistant", ""), ("assistant", "a\nb")],
        3: [("user", "</s>[INST] ok [/INST]")],
    }
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = chat.digest_conversations(chat.format_conversations(turns)).collect()
    assert len(found) == len(talks)
    for r in found:
        said = "".join(f"{role}\n{text or ''}\n" for role, text in talks[r.conv_id])
        learned = "".join(text or "" for role, text in talks[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(talks[r.conv_id]), len(learned))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.formatted_chars > len(said) - 2 * r.n_turns


def test_url_rules_equal_brute_force(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.example.net", "/en/x/", "block"), ("org", "/fr/", "allow")]
    urls = [None, "", "no scheme", "http://", "http://net", "HTTP://A.NET/", "http://example.net/en", "http://example.net/en/",
            "https://c.b.example.net/en/x/y/z?q=/fr/", "https://b.example.net/en/xy", "http://notexample.net/en/1", "x://y.org/fr/#a",
            "http://org/fr//", "http://a.com/r?u=http://b.net/", "http://.net/", "http://a.b.c.d.e.f.net/" + "s/" * 500, "http://É.Net/\n"]
    frame = spark.createDataFrame([*enumerate(urls), (0, None)], "page_id int, url string")
    found = url_rules.judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")
        fits = [x for x in rules if (host == x[0] or host.endswith("." + x[0])) and path.startswith(x[1])]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best and best[0] + best[1], best[2] if best else "allow")


PAGE = """<html><head><title>T</title><script>"</p>"</script></head><body><div class="nav-bar">Menu {i}</div><div>Our fine site</div>
<{tag}><h1>Head {i}</h1><p>One &amp; two<b> bold</b>&nbsp;{i}<br>x<p>All rights reserved.<div class="comments">me too</div>
<form>Name</form><aside>See {i}</aside></{tag}><div>Ring us</div><footer>F {i}</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_articles_without_template(spark, tag):
    rows = [(i, f"http://{'a' if i % 2 else 'b'}.com/{i}", PAGE.format(i=i, tag=tag)) for i in range(40)]
    rows += [(100, None, None), (101, "http://a.com/", ""), (102, "x", "plain &lt;text&gt; <b"), (103, "http://c.com/", "<p>a<p>b</div>c")]
    found = {r.page_id: r.text for r in articles.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(found[i] == f"Head {i}\n\nOne & two bold {i} x\n\nAll rights reserved." for i in range(40))
    assert [found[i] for i in (100, 101, 102, 103)] == ["", "", "plain <text>", "a\n\nb\n\nc"]


def test_comments_marked_up_as_articles_are_left_out():
    page = "<article class='post share-wide'><p>Story</p><article class='comment'><p>Nice</p></article></article><article class='reply'>Me too</article>"
    assert articles.extract(page, None) == "Story"


def site(spark, page: str, n: int = 60) -> list[str]:
    """The articles of made-up pages of one host; `{i}` is the page's number and `{word}` a name of its own."""
    words = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(n)]
    rows = [(i, "http://a.com/", page.replace("{i}", str(i)).replace("{word}", w)) for i, w in enumerate(words)]
    found = articles.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_template_is_found_on_large_hosts_and_long_pages(spark):
    page = "<body><div>Our fine site</div><div id='post-{i}' class='{word}'>Text {i}</div><div>Ring us</div></body>"
    assert site(spark, page, 300) == [f"Text {i}" for i in range(300)]
    long = "".join(f"<h2>Head {k} of {{i}}</h2><p>Part {k} of {{i}}</p>" for k in range(40))
    texts = site(spark, f"<body>{long}<div>Ring us</div></body>", 20)
    assert texts[7].split("\n\n") == [f"{x} {k} of 7" for k in range(40) for x in ("Head", "Part")]


def test_all_varying_text_is_kept(spark):
    page = "<body><div>Our fine site</div><h1>Head {i}</h1><div class='lead'>Lead {i}</div><div class='text'>" + "Long text {i}. " * 30 + "</div></body>"
    assert site(spark, page) == [f"Head {i}\n\nLead {i}\n\n" + " ".join([f"Long text {i}."] * 30) for i in range(60)]


def test_text_beside_article_elements_is_kept(spark):
    page = "<body><div>Our fine site</div><div>" + "Main text {i}. " * 9 + "</div><article>See {i}</article></body>"
    assert site(spark, page) == [" ".join([f"Main text {i}."] * 9) + f"\n\nSee {i}" for i in range(60)]
    assert site(spark, page, 1)[0].endswith("Main text 0.\n\nSee 0")  # one page does not show what is template


@pytest.mark.parametrize("n", [2, 5, 60])
@pytest.mark.parametrize("tag", ["article", "div class='recipe'", "div"])
def test_headings_that_all_articles_repeat_stay(spark, tag, n):
    page = (
        f"<body><div>Our fine site</div><{tag}><h1>Soup {{i}}</h1><div><h2>Ingredients</h2></div><section><p>" + "Water {i}. " * 9
        + "</p></section><div><h2>Method</h2></div><section><p>" + "Boil {i}. " * 9
        + f"</p></section><div>Always wash your hands.</div></{tag.split()[0]}><div class='foot'>Ring us</div></body>"
    )
    want = "Soup {i}|Ingredients|" + " ".join(["Water {i}."] * 9) + "|Method|" + " ".join(["Boil {i}."] * 9) + "|Always wash your hands."
    assert site(spark, page, n) == [want.format(i=i).replace("|", "\n\n") for i in range(n)]


@pytest.mark.parametrize("n", [10, 300])
def test_siblings_are_aligned_as_well_in_long_lists(n):
    def node(kind):
        return [kind, 1, {0}, 0, []]

    page = [node(kind) for _ in range(n) for kind in ("div a", "div b")]
    pairs = articles.run(articles.match_children(page, [node("div b"), *page], articles.CommonTrees()))
    assert pairs == [(i, i + 1) for i in range(2 * n)]


def test_small_parts_of_articles():
    page = (
        "<article><header><h1>Sums</h1></header><p>As <math><mi>a</mi><mo>+</mo><mn>1</mn></math> shows"
        "<span class='advert'>Buy <span>now</span></span>, <a class='share'>so</a> <i class='ad'>far</p><p>on</p><footer>F</footer></article>"
    )
    assert articles.extract(page, None) == "Sums\n\nAs a+1 shows, so\n\non"


@pytest.mark.parametrize("outer", ["div class='content has-sidebar'", "div class='page no-header'", "form id='form'", "div class='widget'"])
def test_containers_of_the_article_are_no_asides(outer):
    inner = "<div class='site-header'>Home</div><article class='post comments-open'><p>Story of the day</p></article>"
    page = f"<body><{outer}>{inner}<ul class='menu'><li>One<li>Two</ul></{outer.split()[0]}><div class='comments'>Nice</div></body>"
    assert articles.extract(page, None) == "Story of the day"


def test_deeply_nested_blocks_close_where_they_should(spark):
    deep = "<div>" * 3000 + "Deep {i}<div class='menu'>Menu {i}</div>" + "</div>" * 3000
    page = f"<body><div>Our fine site</div><article><p>Start {{i}}</p>{deep}<p>End {{i}}</p></article></body>"
    assert site(spark, page, 12) == [f"Start {i}\n\nDeep {i}\n\nEnd {i}" for i in range(12)]
