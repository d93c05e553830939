"""Encoding, token counts, page text, archives, mixing, toxicity and neighbours."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climetrics.llm.bpe import Encoder, TokenizationAutomaton, decode_ids, encode_texts
from climetrics.llm.nearest_neighbours import nearest_neighbours
from climetrics.llm.page_text import main_text
from climetrics.llm.source_mixing import mix_sources, mixed_documents, route_words, share_targets
from climetrics.llm.token_counts import section_counts, section_token_counts
from climetrics.llm.toxicity import fit_toxicity, maximal_runs, score_toxicity
from climetrics.llm.web_archive import read_archives, resolve_revisits, write_archives
from climetrics.session import work_dir


@pytest.fixture(scope="module")
def bpe_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_automaton_encodes_as_the_tokenizers_library(bpe_file):
    with open(bpe_file, encoding="utf-8") as file:
        encoder = Encoder(TokenizationAutomaton.from_json(file.read()))
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "é", "'s", "12", "²", "!", "…", "　", "漢字", "😀", "<|endoftext|>", "\r\n", "-", "\x00"]
    random_ = random.Random(8)
    texts = ["".join(random_.choices(parts, k=random_.randrange(20))) for _ in range(3000)] + [" " * 70, "a" * 5000, "ab" * 300]
    library = Tokenizer.from_file(bpe_file).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(encoder.packed(t), np.int32).tolist() for t in texts] == [e.ids for e in library]


def test_decoding_gives_the_text_back(docs, bpe_file):
    texts = {1: "Größe 12\n\n  x", 2: None, 3: "", 4: "long " * 20_000, 5: "a<|endoftext|>b"}
    encoded = encode_texts(docs(list(texts.items())).withColumn("token_ids", F.lit(1)), bpe_file)
    found = {r["doc_id"]: r["text"] for r in decode_ids(encoded, bpe_file).collect()}
    assert found == {k: v or "" for k, v in texts.items()}


@pytest.mark.parametrize("rule, expected", [("first", [2, 0, 1]), ("most", [1, 1, 1]), ("share", [1.25, 0.75, 1])])
def test_tokens_across_a_boundary_follow_the_rule(rule, expected):
    starts, ends = np.array([0, 2, 6]), np.array([2, 6, 8])
    assert section_counts(starts, ends, np.array([0, 3, 6]), np.array([3, 6, 8]), rule).tolist() == expected


def test_line_counts_add_up_to_the_whole_text(docs, tokenizer_dir):
    texts = [(1, "One line.\n\n\nÉtude 漢字\nlast"), (2, None), (3, "")]
    rows = section_token_counts(docs(texts), os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")).orderBy("doc_id", "section").collect()
    whole = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")).encode(texts[0][1]).ids
    assert sum(r["n_tokens"] for r in rows if r["doc_id"] == 1) == len(whole)
    assert [(r["doc_id"], r["n_chars"]) for r in rows] == [(1, 10), (1, 1), (1, 1), (1, 9), (1, 4), (3, 0)]


def test_page_text_leaves_out_everything_but_the_article():
    page = """<html><head><title>T</title></head><body><header class="site-header"><a href="/">Site</a></header>
    <div id="cookie-notice">We use cookies on this page. Accept?</div><ul class="menu"><li><a href="a">One</a><li><a href="b">Two</a></ul>
    <div class="post-content"><h1>Big news</h1><p>The first paragraph has <b>many</b>  words.
    <div class="ad">Buy this very good product today, you will like it.</div><p>R&eacute;sum&eacute; &lt;b&gt;<p>Short.</div>
    <section class="comments"><p>I liked this article very much, thank you for it.</p></section>
    <form><label>Mail</label></form><aside>More stories for you.</aside><footer>&copy; 2020</footer><script>x = "<p>no</p>"</script>"""
    assert main_text(page) == "Big news\nThe first paragraph has many words.\nRésumé <b>\nShort."
    assert [main_text(t) for t in ("", "<p", "<!-- open", "<script>x")] == [""] * 4


@pytest.mark.parametrize("start", ["<body>", "", "</head>", "<div>"])
def test_a_head_needs_no_end_tag(start):
    page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>{start}<p>The first paragraph of this page has quite a few words.</p>"
    assert main_text(page) == "The first paragraph of this page has quite a few words."


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_a_layout_name_does_not_hide_the_article(tag):
    text = "\n".join(f"Paragraph {k} of the article says something new about the weather of this year." for k in range(4))
    article = f"<{tag}>" + "".join(f"<p>{line}</p>" for line in text.split("\n")) + f"</{tag}>"
    side = '<div class="sidebar"><p>Other stories that you may like to read today.</p></div>'
    comments = '<div class="comments">' + "<p>I liked this very much, thank you for writing about it.</p>" * 12 + "</div>"
    menu = '<ul class="menu"><li><a href="a">One</a><li><a href="b">Two</a></ul>'
    assert main_text(f'{menu}<div class="layout has-sidebar">{article}{side}</div><footer>2020</footer>') == text
    assert main_text(f'<div id="with-nav"><div class="has-sidebar">{menu}{article}{comments}{side}</div></div>') == text
    assert main_text(f"{menu}{article}{comments}") == text


# Pages and comments below are made up for the tests.
SENTENCE = "The first paragraph has quite a few words about the weather."
COMMENT = "<p>{}</p><p>I liked this article very much, thank you for it.</p>"
REPLIES = "".join(f'<div class="c c{k}">{COMMENT.format(name)}<a href="#">Reply</a></div>' for k, name in enumerate(["Ann", "Bob"]))


@pytest.mark.parametrize(
    "part, text",
    [
        ('<ul><li><a href="x">Source one</a></li><li><a href="y">Source two</a></li></ul>', ["Source one", "Source two"]),
        ('<div class="share-price"><p>It rose to 42 dollars.</p></div>', ["It rose to 42 dollars."]),
        ('<p class="search-result-note">Notes on the results.</p>', ["Notes on the results."]),
        ('<div class="share-links"><a href="x">Post this</a></div>', []),
        ('<div class="newsletter-box"><p>Sign up to our letter today, it is free.</p></div>', []),
        (f'<section id="responses">{COMMENT.format("Ann")}</section>', []),
        (f"<div>{REPLIES}</div>", []),
    ],
)
def test_names_inside_an_article_need_evidence(part, text):
    page = f'<nav><a href="/">Home</a></nav><article><h1>Title</h1><p>{SENTENCE}</p>{part}<p>{SENTENCE}</p></article>'
    assert main_text(page).split("\n") == ["Title", SENTENCE, *text, SENTENCE]


@pytest.mark.parametrize("comments", [f'<section id="responses">{COMMENT.format("Ann")}</section>', f"<div>{REPLIES}</div>", f"<section>{COMMENT.format('Ann')}</section>"])
def test_comments_after_the_article_are_left_out(comments):
    assert main_text(f"<article><h1>Title</h1><p>{SENTENCE}</p><p>{SENTENCE}</p></article>{comments}") == f"Title\n{SENTENCE}\n{SENTENCE}"


@pytest.mark.parametrize("unclosed", ["<center>", '<div class="share-x">', "<td><center></b1>", "<li>a<div class=ad>"])
def test_deep_pages_keep_their_article(unclosed):
    assert main_text(f"<article><p>{SENTENCE}</p></article>{unclosed * 20_000}").split("\n")[0] == SENTENCE


def test_archives_hold_equal_payloads_once(spark):
    long = "<p>ü\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(7, "u", long), (3, "a b\r\nX: y", long), (5, None, "short"), (6, "u", "short"), (8, "u", None), (9, "u", "")]
    folder = work_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, records=2)
    records = read_archives(spark, folder)
    assert {r["page_id"]: r["payload"] for r in records.collect()} == {i: None if i == 7 else html or "" for i, _, html in pages}
    found = {r["page_id"]: r for r in resolve_revisits(records).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if page_id == 7 else ("response", None))


def test_capped_targets_share_the_rest_by_weight():
    assert share_targets([10, 100, 100], [3, 1, 2], 315, 2) == pytest.approx([20, 295 / 3, 590 / 3])
    assert share_targets([0, 0], [1, 1], 0, 2) == [0, 0]


def test_shared_documents_go_where_they_are_needed():
    """The pattern of both sources fills the target that its own documents can't."""
    assert route_words([([0], 10), ([0, 1], 10), ([1], 2)], [10, 12], 2) == [10, 10, 2]


def test_mix_comes_near_the_targets(docs):
    random_ = random.Random(6)
    rows = [(k, "w " * random_.randrange(1, 60), random_.choice(["a", "b", "b", "b", None])) for k in range(3000)] + [(9000, None, "a"), (9001, "", "z")]
    mix = mix_sources(docs(rows))
    taken = mix.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 0.01 * r["target"] + 1 for r in taken)
    assert mix.where("taken > 2 * size").isEmpty() and mix.count() == len(rows)
    assert mix.exceptAll(mix_sources(docs(rows[::-1]))).isEmpty()
    assert mixed_documents(docs(rows)).count() == mix.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs([])).count() == 0


def test_words_left_by_a_long_document_go_to_later_ones(docs):
    """No unused document may fit what a source still lacks, even with long ones in every bucket."""
    rows = [(k, "w " * (50_000 if k % 250 == 7 else 10), "a") for k in range(2000)]
    mix = mix_sources(docs(rows), weights=[1.0], total_share=0.4643, repeats=1).collect()
    lacking = mix[0]["target"] - sum(r["taken"] for r in mix)
    assert 0 <= lacking < min(r["size"] for r in mix if not r["copies"])


def test_maximal_runs():
    assert maximal_runs([(0, 4.0), (2, 3.0), (30, 2.0)], -1.0) == [(0, 2, 6.0), (30, 30, 2.0)]


def test_toxicity_is_learned_from_labels(spark, docs):
    """The insults and the harmless words are made up for the test."""
    random_ = random.Random(9)
    rows, labels = [], []
    for k in range(600):
        text = [f"word{random_.randrange(300)}" for _ in range(random_.randrange(5, 200))]
        if k % 5 == 0:
            for _ in range(3):
                text.insert(random_.randrange(len(text)), random_.choice(["zounds", "blaggard"]))
        rows.append((k, " ".join(text)))
        labels.append((k, int(k % 5 == 0)))
    rows += [(1000, None), (1001, ""), (1002, "A ZOUNDS and a blaggard!")]
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(docs(rows), fit_toxicity(docs(rows), known.where("doc_id < 400"))).collect()}
    held_out = range(400, 600)
    assert np.mean([(found[k]["toxicity"] >= 0.5) == (k % 5 == 0) for k in held_out]) > 0.97
    assert found[1000]["toxicity"] == found[1001]["toxicity"] < 0.5 < found[1002]["toxicity"]
    assert [(p["start"], p["end"]) for p in found[1002]["passages"]] == [(2, 23)]
    assert fit_toxicity(docs(rows), known.limit(0)).tokens == {}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8)) * rng.choice([0.01, 1, 50], size=(300, 1))]
    vectors += [vectors[0]] * 30 + [None, [0.0] * 8, [float("inf")] * 8, [None] * 8, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    matrix = np.array(vectors[:330])
    for query in range(0, 330, 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(330), -scores)).tolist() if k != query]
        assert found.pop(query) == order[:7]
    assert not found
