"""Top-k search against brute force; main text of made-up pages."""

import html
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxshortage.llm import block_lstm, html_text, pivot_search


def test_top_k(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(0, 0.2, (300, 8)).astype("float32")
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    # Rows that take no part: null, holding a null, not a number or infinite.
    odd = [(1000, None, 0), (1020, [None] * 8, 0), (1040, [float("nan")] * 8, 0), (1060, [float("inf")] * 8, 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    whole = np.floor(64 * vectors.astype(float))
    expected = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        expected += [(q, r, i, int(scores[i])) for r, i in enumerate(best, 1)]
    found = pivot_search.top_k(table, F.col("vec_id") % 20 == 0, k=7, block=64, query_block=4)
    assert sorted(map(tuple, found.collect())) == expected
    few = pivot_search.top_k(table.where("vec_id < 3"), F.col("vec_id") % 20 == 0)
    assert [(r["rank"], r["query_id"]) for r in few.orderBy("rank").collect()] == [(1, 0), (2, 0)]
    assert pivot_search.top_k(table.where(F.lit(False)), F.lit(True)).count() == 0


def test_top_k_compares_vectors_of_one_length(spark):
    rows = [(0, [1.0, 1.0]), (1, [2.0, 0.0]), (2, [1.0, 2.0]), (20, [3.0]), (21, [1.0]), (22, [4.0]), (40, []), (41, []), (60, [1.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = pivot_search.top_k(table, F.col("vec_id") % 20 == 0, scale=1.0, pivots=2)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 2, 3), (0, 2, 1, 2), (20, 1, 22, 12), (20, 2, 21, 3), (40, 1, 41, 0)]


# A made-up page: one article among the usual page parts.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><header><div class="logo">My site</div></header><nav><ul><li><a href="/">Home</a></li><li><a>News</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>First <b>bold</b>
 words.<p>Second&nbsp;&lt;part&gt;.</p><div class="ad">Buy now!</div><ul><li>One point</li></ul></article>
<aside><p>Read this too.</p></aside><form><label>Your mail</label></form><section class="comments"><p>Great text!</p></section>
<footer>&copy; 2024</footer></body></html>"""


STORY = ["The river rose in the night and the village woke to the sound of water against the doors.",
         "By noon the bridge was gone, and nobody could reach the other side.", "Help came late."]
# Made-up pages with their main text as a reader would pick it.
WRITTEN = [
    (PAGE, ["A & B", "First bold words.", "Second <part>.", "One point"]),
    ("<html><body><div><h1>The flood</h1>" + "".join(f"<p>{p}</p>" for p in STORY) + "</div></body></html>", ["The flood", *STORY]),
    ("".join(f"<p>{p}" for p in STORY), STORY),
    (f"<body><nav><a>Home</a></nav><article><h2>Flood</h2><p>{STORY[0]}</p><p>Buy now and save 30 %!</p><p>{STORY[2]}</p></article>",
     ["Flood", STORY[0], STORY[2]]),
    (f"<article><p>{STORY[1]}</p></article><div id='respond'>Great article, thank you!</div><footer>Contact us</footer>", [STORY[1]]),
    (f"<ul class=menu><li><a>Home</a><li><a>News</a></ul><p>{STORY[0]}</p><p>{STORY[1]}</p><p>We use cookies to improve this site.</p>",
     STORY[:2]),
    (None, []), ("", []), ("<p", []), ("<nav><a>Home</a></nav>", []),
]


def _article(page: str) -> str:
    """What stands in the article element, read without the operator's parser."""
    inner = re.sub(r"<!--.*?-->", "", re.search(r"<article[^>]*>(.*?)(</article>|<footer|$)", page, re.DOTALL)[1], flags=re.DOTALL)
    parts = re.split(r"</?(?:p|h\d|ul|ol|li|div|blockquote|table|tr|td|pre|section)\b[^>]*>", re.sub(r"<br\s*/?>", " ", inner))
    texts = [" ".join(html.unescape(re.sub(r"<[^>]+>", "", part)).split()) for part in parts]
    return "\n".join(t for t in texts if t)


def test_main_text(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("page_id", "url", "html")
    own = spark.createDataFrame([(-i, None, page) for i, (page, _) in enumerate(WRITTEN, 1)], pages.schema)
    found = {r["page_id"]: r for r in html_text.extract_text(pages.union(own).withColumn("text", F.lit(1))).collect()}
    for i, (_, text) in enumerate(WRITTEN, 1):
        assert (found[-i]["text"], found[-i]["n_chars"]) == ("\n".join(text), len("\n".join(text)))
    for row in pages.collect():
        assert found[row["page_id"]]["text"] == _article(row["html"])
    assert html_text.extract_text(pages.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("page", ["<div>" * 100_000 + "a", "<p>" + "<b>x" * 100_000, "<ul>" + "<li>x" * 50_000,
                                  "".join(f"<div class=c{i}>t" for i in range(30_000))], ids=["blocks", "inline", "items", "classes"])
def test_deep_and_long_pages_take_linear_time(page):
    start = time.process_time()
    assert html_text.blocks(page)
    assert time.process_time() - start < 30


def test_every_word_of_a_block_counts():
    words = html_text.WordVectors(["the river rose in the night"])
    plain = html_text._codes("the river rose in the night " * 20)
    assert not words.mean(plain).any() and words.mean(np.append(plain, html_text._codes("cookies"))).any()


def test_a_very_long_page_does_not_widen_the_others():
    """Memory follows the blocks there are, not the longest page times the number of pages."""
    weights = block_lstm.start_weights(html_text.INPUTS, 20)
    weights["bias"] += 50  # keeps every block
    path = np.zeros(html_text._SIZE)
    pages = [[(path, f"block {i}")] * n for i, n in enumerate([3, 4000, 0] + [5] * 125)]
    words = html_text.WordVectors([])
    tracemalloc.start()
    found = html_text.main_text(pages, words, weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == ["\n".join(t for _, t in page) for page in pages]
    assert peak < 50e6
