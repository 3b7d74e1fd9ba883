"""Operators that judge or change each row alone."""

import itertools
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import html_text, line_quality, toxicity
from marketlens.llm.bpe import Lexicon, WordBpe, decode, encode, readable_text
from marketlens.llm.line_rules import clean_lines
from marketlens.llm.url_filter import UrlRule, filter_urls

TEXTS = [
    "Hello, world! It's 2024 & don't stop.",
    "ΑΣ ΟΔΟΣ straße É é 三日 🙂🙂",
    "<|endoftext|>tail <|startoftext|>",
    "unseenwordqqzzxx " * 40,
    "a" * 5001 + " abab'sab 1\x1c2 \x1d x\x85y",
    "<|ENDOFTEXT|> 'll",
    "",
    None,
]


def test_tokens_equal_the_tokenizer_library(spark, tokenizer_file):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(tokenizer_file)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for words in (0, 5, 1000):  # the lexicon's size must not show
        tokens = docs.select("doc_id", encode(docs, tokenizer_file, lexicon_words=words).alias("t")).select("doc_id", "t.*")
        rows = tokens.select("doc_id", "ids", "decoded", decode(F.col("ids"), tokenizer_file).alias("text")).collect()
        assert len(rows) == len(TEXTS)
        for r in rows:
            want = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
            assert r.ids == want
            assert r.text == r.decoded == library.decode(want, skip_special_tokens=False)


def test_decoded_tokens_read_as_words(tokenizer_file):
    model = WordBpe.from_file(tokenizer_file)
    pieces = " ".join(model.tokens()[i] for w in ("café", "!", "zzyzx") for i in model.encode_words([w])[0])
    assert readable_text(pieces) == "café ! zzyzx"


def test_lexicon_shares_suffixes_and_finds_only_its_words(tmp_path):
    words = {w: [k, k + 1] for k, w in enumerate(("ring", "sing", "string", "bring", "é", "r", "rings"))}
    lexicon = Lexicon.compile(words)
    assert len(lexicon.final) < len({w.encode()[:k] for w in words for k in range(len(w.encode()) + 1)})
    (tmp_path / "words.bin").write_bytes(lexicon.to_bytes())
    mapped = Lexicon.open(str(tmp_path / "words.bin"))
    found = mapped.lookup([*words, "rin", "ringss", "zing"])
    assert [f.tolist() for f in found[: len(words)]] == list(words.values())
    assert found[len(words) :] == [None] * 3
    assert Lexicon.compile({}).lookup(["a"]) == [None]


def brute_repeats(words: list[str]) -> int:
    runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    return len({k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)})


def test_line_statistics_match_a_direct_count(spark, odd_documents):
    phrase = "a b c d e f g"
    texts = [f"{phrase} x {phrase}\n{phrase}\n#1 | $2\n#1 | $2", "a a a a a a a", "a b c d", "é\x0b日 b\r\nb\r\n\n"]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = clean_lines(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == brute_repeats(words)
        assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words))


def test_documents_go_only_when_they_lose_most_of_their_lines(spark):
    prose = "The committee met on Tuesday and agreed to repair the old bridge before winter comes."
    menu = "Home | News | Sports | Weather | Contact | About | Help | More | Login | Search | Top"
    docs = spark.createDataFrame([(1, prose), (2, f"{prose}\n{menu}"), (3, f"{menu} | A\n{menu}"), (4, f"{prose}\nAll rights reserved.")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in clean_lines(docs, max_loss=0.6).collect()}
    assert {k: r.kept for k, r in rows.items()} == {1: True, 2: True, 3: False, 4: True}
    assert rows[2].clean_text == rows[4].clean_text == prose


def test_an_input_column_named_like_a_result_gives_way(odd_documents):
    judged = clean_lines(odd_documents)
    assert judged.columns.count("kept") == 1 and dict(judged.dtypes)["kept"] == "boolean"


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://A.Example.NET/en/x?q", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("http://example.net/fr/", "example.net", "/fr/", "net/", "block"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("http://x.org?casino", "x.org", "", None, "allow"),
        ("http://essex.com/sussex", "essex.com", "/sussex", None, "allow"),
        ("http://x.com/casino", "x.com", "/casino", None, "block"),
        ("http://x.com/cheap-flights", "x.com", "/cheap-flights", None, "allow"),
        ("http://x.com/cheap-pills", "x.com", "/cheap-pills", None, "block"),
        ("no scheme", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_verdicts(spark, url, host, path, rule, verdict):
    rules = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"))
    r = filter_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), rules=rules).first()
    assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


@pytest.fixture(scope="module")
def page_model():
    return html_text.train(html_text.labelled_pages())


def test_page_text_leaves_out_everything_but_the_article(page_model):
    page = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
      <nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Caf&eacute; &amp; bar</h1><p>First   <b>bold</b>
      words of the story, told at some length so that it reads like one.<p>Second paragraph &#169; here.</article>
      <section id="comments"><p>I disagree with all of this, and strongly so.</p></section><footer>Imprint</footer></body>"""
    want = "Café & bar\nFirst bold words of the story, told at some length so that it reads like one.\nSecond paragraph © here."
    assert html_text.main_text(page_model, page) == want
    assert html_text.main_text(page_model, "") == ""


@pytest.mark.parametrize(
    "head",
    [
        "<head><title>t</title><body>",
        "<head><title>t</title><meta name=a><noscript><img src=x></noscript><link rel=b>",
        "<head><title>t</title><noscript><link rel=b></noscript></head><body>",
    ],
)
@pytest.mark.parametrize("start", ["<article><p>", "Loose text. <article><p>", "<b>Bold</b> text. <article><p>"])
def test_a_head_ends_where_the_body_begins(head, start):
    shown = [n.text[0] for n in html_text.parse(f"<html>{head}{start}The story.</article></html>") if n.text]
    assert shown == [t for t in (re.sub("<.*?>", "", start).strip(), "The story.") if t]


def test_page_model_generalizes_to_pages_filled_anew():
    model = html_text.train(html_text.labelled_pages(copies=4, seed=1))
    right = total = 0
    for page in html_text.labelled_pages(copies=3, seed=2):
        nodes = html_text.parse(page)
        main = html_text.labels_of(nodes)
        found = html_text.main_text(model, page)
        total += 1
        right += found == "\n".join(n.text[0] for n, m in zip(nodes, main) if n.text and m)
    assert right / total > 0.85


STORY, MORE = "First words of the story, told at some length.", "Second part of it."


@pytest.mark.parametrize(
    "page",
    [
        f"<article><nav><a href=x>Home</a></nav><p>{STORY}</p><aside>See this, too.</aside><p>{MORE}</p><footer>Printed by us.</footer></article>",
        f"<article><p>{STORY}</p><div class='ad'>Buy now, it is cheap.</div><form><p>Sign up here.</p></form><p>{MORE}</p></article>",
        f"<article><p>{STORY}</p><p>{MORE}</p><div class='comments'><p>I disagree with all of it.</p></div></article>",
        f"<div>{STORY}</div><div>{MORE}</div>",
        f"<article><p title=it's>{STORY}</p><p>{MORE}</p></article>",
        f'<article class="a""><p>{STORY}</p><p>{MORE}</p></article><footer>Printed by us.</footer>',
        f"<article><!--><p>{STORY}</p></><p data-x='>' class = \"p\">{MORE}</p></article><!-- <p>No.</p> --!><p class='cut off",
    ],
)
def test_main_text_of_unusual_pages(page_model, page):
    """Made-up pages: unwanted parts inside the article, plain blocks, and markup with stray quotes."""
    assert html_text.main_text(page_model, f"<html><body>{page}</body></html>") == f"{STORY}\n{MORE}"


def test_malformed_pages_take_linear_time():
    pages = ["<div>{}", "<div></span>", "<p title=\"x>", "<p a='x ", "<p ", "<!--", "</", "<b></i><div>", "<p a  ="]
    began = time.process_time()
    for page in pages:
        html_text.parse(page * 20_000)
    html_text.parse("<i><div>" + "<b>" * 20_000 + "</i>" * 20_000)
    html_text.parse("<div>" * 20_000 + "</span>" * 20_000)
    assert time.process_time() - began < 10


def test_tree_marginals_equal_enumeration():
    nodes = html_text.parse("<article>One.<p>Two</p><div><ul><li>Three</ul></div></article><nav>Four")
    rng = np.random.default_rng(4)
    rows, n = html_text.traits(nodes), len(nodes)
    model = html_text.TreeModel(rng.normal(size=rows.shape[1]), rng.normal(size=(2, 2, 2)))
    labels = np.array(list(itertools.product((0, 1), repeat=n)))
    score = labels @ (rows @ model.weights)
    for k in range(1, n):
        score += model.edges[int(bool(nodes[k].text))][labels[:, nodes[k].parent], labels[:, k]]
    chance = np.exp(score) / np.exp(score).sum()
    assert np.allclose(model.marginals(nodes, rows)[0], chance @ labels)


def labelled(spark, data_dir, label, parts, fold):
    import zlib

    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    rows = docs.join(labels, "doc_id").select("doc_id", "text", label).orderBy("doc_id").collect()
    out = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % parts == fold]
    return [r for r in rows if r not in out], out


def test_line_quality_on_held_out_documents(spark, tiny_dir):
    known, held = labelled(spark, tiny_dir.replace("sf0.001", "sf0.01"), "quality", 4, 2)
    model = line_quality.train([r.text for r in known], [r.quality for r in known])
    frame = spark.createDataFrame([(r.text, r.quality) for r in held] + [(None, 1), ("", 1)], "text string, quality int")
    rows = frame.select("quality", line_quality.score_quality(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.7) == r.quality for r in rows[:-2]) / len(held) > 0.95


def test_toxicity_on_held_out_documents(spark, tiny_dir):
    known, held = labelled(spark, tiny_dir.replace("sf0.001", "sf0.1"), "toxic", 5, 0)
    model = toxicity.train([r.text for r in known], [r.toxic for r in known])
    frame = spark.createDataFrame([(r.text, r.toxic) for r in held] + [(None, 0), ("", 0)], "text string, toxic int")
    rows = frame.select("toxic", toxicity.score_toxicity(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in rows) / len(rows) > 0.97


def test_classifiers_without_training_texts_are_undecided():
    assert toxicity.train([], []).offset == 0
    assert line_quality.train([], []).calibrated(0.3) == 0.5
