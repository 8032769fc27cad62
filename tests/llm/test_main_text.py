"""Main text of pages: the parser's blocks, the labeller on held-out pages, and odd rows through Spark."""

import numpy as np
import pytest

from gapwise.llm import main_text
from gapwise.llm.block_labeller import BlockLabeller, padded, path_slots
from gapwise.llm.html_blocks import blocks
from gapwise.llm.practice_pages import practice

#: A made-up page in no layout that the practice pages use as it stands.
NEWS = """<html><head><title>t</title><style>p{}</style></head><body><div id="wrap"><div id="top-bar"><a href=/>My Site</a></div>
<ul class="nav-primary"><li><a>Home</a></li><li><a>World</a></li></ul><div class="cookie-consent"><p>We value your privacy.</p><button>OK</button></div>
<div class="post__body"><h1>River &amp; town</h1><p>The river   rose two metres on <b>Mon</b>day.<br>Hundreds left.</p><script>var t="</p>";</script>
<div class="ad-container">Buy our boots. They are cheap!</div><p>Rain goes on until Thursday. Schools stay closed.</p></div>
<div id="comments"><h3>2 comments</h3><div class="comment"><b>Tom</b><p>I live there. It was a terrible night.</p></div></div>
<form><label>Email</label><input><button>Subscribe</button></form><div class="footer">&copy; 2024 My Site</div></div></body></html>"""


@pytest.fixture(scope="module")
def labeller():
    return main_text.train()


def test_blocks_of_broken_markup():
    page = "a < b &amp;&lt;<P class='x y1'>one<p>two<b>3</b><!-- <p>no --><li>4</ul></i>5<!doctype x><script>x</scrip<p>gone"
    assert [b.text for b in blocks(page)] == ["a < b &<", "one", "two3", "45"]
    assert blocks("<p class=x id='a-b'>t")[0].names == ("p", ".x", ".a", ".b")
    assert [b.text for b in blocks("<svg>left <p>in</p> \xa0 <a '>x")] == ["left", "in", "x"]
    assert blocks("") == blocks("<!-- never closed <p>x") == []


@pytest.mark.parametrize("page", ["<a '" * 30_000, "<div>" * 60_000 + "x", '<p class="' * 30_000, "&" * 200_000, "<svg>" * 30_000])
def test_hostile_pages_end(page):
    assert len(blocks(page)) <= 30_000


def test_gradients_match_differences():
    pages, labels = practice(2, 8)
    model = BlockLabeller()
    x, live = padded([model.inputs(p) for p in pages])
    slots = [(t, i, path_slots(b)) for i, p in enumerate(pages) for t, b in enumerate(p)]
    wanted = np.zeros(x.shape[:2], np.float32)
    for i, own in enumerate(labels):
        wanted[: len(own), i] = own
    _, grads = model.gradients(x, live, slots, wanted)
    for name in ("down_own", "up_in", "down_bias", "out"):
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        losses = []
        for step in (0.01, -0.02):
            model.p[name][at] += step
            losses.append(model.gradients(x, live, slots, wanted)[0])
        model.p[name][at] += 0.01
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(grads[name][at], rel=0.05)


def test_held_out_pages(labeller):
    pages, labels = practice(300, 99)
    right = sum((chosen == labels[i]).sum() for i, chosen in labeller.label(pages))
    assert right / sum(map(len, labels)) > 0.985


def test_odd_pages_through_spark(spark, labeller):
    article = "River & town The river rose two metres on Monday. Hundreds left. Rain goes on until Thursday. Schools stay closed."
    long = "<article>" + "<p>One more sentence here, and it ends.</p>" * 30_000 + "</article><footer>&copy; x</footer>"
    rows = [(1, "u", NEWS, "x", 0), (1, "u", NEWS, "x", 0), (2, None, None, "x", 0), (3, "", "", "x", 0), (4, "v", long, "x", 0), (5, "w", "<p>Only text.", None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars long")
    whole = " ".join(["One more sentence here, and it ends."] * 30_000)
    want = [(1, "u", article), (1, "u", article), (2, None, ""), (3, "", ""), (4, "v", whole), (5, "w", "Only text.")]
    got = sorted((tuple(r) for r in main_text.extract_text(df, labeller).collect()), key=lambda r: r[0])
    assert got == [(*w, len(w[2])) for w in want]
    assert main_text.extract_text(df.limit(0), labeller).count() == 0


def test_articles_of_the_page_table(spark, small, labeller):
    """These pages name their article element, so the expected text can be read off the markup."""
    pages = spark.read.parquet(f"{small}/pages.parquet")
    want = {r.page_id: " ".join(b.text for b in blocks(r.html or "") if "article" in b.names) for r in pages.collect()}
    assert {r.page_id: r.text for r in main_text.extract_text(pages, labeller).collect()} == want
