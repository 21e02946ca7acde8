"""Tests for main-text extraction on synthetic sites with known article text."""

import random
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm import main_text, shard_totals
from tallydesk.llm.html_blocks import parse_blocks
from tallydesk.llm.main_text import ExtractionSettings, extract_main_text
from tallydesk.llm.ragged import Ragged, lengths_to_offsets
from tallydesk.llm.suffix_array import repeat_support, sort_suffixes
from tests.llm.support import to_multiset, random_text, table

TOKENS = st.lists(st.integers(0, 2), max_size=14)
MARKUP = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<nav>",
    "<script>",
    "<![",
    "<!--",
    "</>",
    "&#",
]
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TOKENS.filter(len), st.integers(1, 16))
def test_suffixes_are_sorted(tokens, depth):
    suffixes, _ = sort_suffixes(np.array(tokens), depth)
    assert suffixes.tolist() == sorted(
        range(len(tokens)), key=lambda n: tokens[n : n + depth]
    )


@no_deadline
@given(st.lists(TOKENS, min_size=1, max_size=5), st.integers(1, 5))
def test_repeat_support_counts_streams_sharing_an_ngram(streams, length):
    stream_ngrams = [
        [stream[n : n + length] for n in range(len(stream) - length + 1)]
        for stream in streams
    ]
    supports = [
        [sum(ngram in other for other in stream_ngrams) for ngram in ngrams]
        for ngrams in stream_ngrams
    ]
    expected = [
        max(support[max(n - length + 1, 0) : n + 1], default=1)
        for stream, support in zip(streams, supports)
        for n in range(len(stream))
    ]
    tokens = np.array([token for stream in streams for token in stream], dtype=np.int32)
    actual = repeat_support(
        Ragged(tokens, lengths_to_offsets(list(map(len, streams)))), length
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a &amp; b&nbsp;&#x41;\n  c<b>d</b>e &lt;p&gt;", ["a & b A cde <p>"]),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- c -->x',
            ["x"],
        ),
        ("<p><b>a<br><p>b</p>c<ul><li>d<li>e</ul>", list("abcde")),
        ('<p>a<span hidden>b</span><i class="ad">c</i><button>d</button>e</p>', ["ae"]),
        ("a<div hidden>b</div>c</div></body>d<![odd]>e", ["a", "cde"]),
        (
            "<P title='a>b' x=\"<p>\">1 < 2<svg/> <3<I HIDDEN>x</I><!-->!<!-- open",
            ["1 < 2 <3!"],
        ),
        (
            "<a href=/x/ hidden>a</a>b<textarea><p>c</textarea><br/>d<img src='cut off",
            ["b", "d"],
        ),
    ],
)
def test_parse_blocks_extracts_text(html, texts):
    assert [block.text for block in parse_blocks(html)[0]] == texts


@no_deadline
@given(st.lists(st.sampled_from(MARKUP) | st.text(max_size=3)).map("".join))
def test_parse_blocks_handles_arbitrary_markup(html):
    blocks, containers = parse_blocks(html)
    assert all(
        0 <= container.first <= container.stop <= len(blocks)
        for container in containers
    )


def extract(spark, pages, options=ExtractionSettings()):
    rows = [(n, url, html) for n, (url, html) in enumerate(pages)]
    result_df = extract_main_text(table(spark, "pages", rows), options)
    return sorted(result_df.collect(), key=lambda row: row.page_id)


@pytest.mark.parametrize(
    "shard_bytes", [2**21, 40_000], ids=["whole hosts", "split hosts"]
)
def test_removes_repeated_boilerplate_without_semantic_markup(spark, shard_bytes):
    rng, pages, expected = random.Random(0), [], []
    for host, page_count in {
        "small.example": 2,
        "flat.example": 6,
        "large.example": 90,
    }.items():
        menu, legal, quote, *adverts = (random_text(rng, 12) for _ in range(5))
        for n in range(page_count):
            middle = [quote] * (n % 9 == 4) + ["Yes."] * (n % 2)
            article = [
                random_text(rng, 5),
                random_text(rng, 40),
                *middle,
                random_text(rng, 30),
            ]
            body = "".join(f"<p>{part}</p>" for part in article)
            html = "".join(
                f"<div>{part}</div>" for part in (menu, adverts[n // 45], body, legal)
            )
            if host == "flat.example":
                html = html.replace(f"<div>{body}</div>", body)
            pages.append(
                (f"https://user@{host.upper() if n % 2 else host}:80/{n}?a=b", html)
            )
            expected.append(("\n".join(article), 3, 0))
    actual = extract(spark, pages, ExtractionSettings(shard_bytes=shard_bytes))
    assert [(row.text, row.n_repeated, row.n_marked) for row in actual] == expected


@pytest.mark.parametrize("shard_bytes", [2**30, 20_000, 500])
def test_removes_block_repeated_on_few_pages_regardless_of_sharding(spark, shard_bytes):
    rng = random.Random(3)
    advert = random_text(rng, 45)
    articles = [random_text(rng, 200) for _ in range(41)]
    bodies = [f"<div><p>{article}</p></div>" for article in articles]
    pages = [("http://a.example", f"{body}<div>{advert}</div>") for body in bodies[:3]]
    pages += [("http://a.example", body) for body in bodies[3:30]]
    pages += [("http://b.example", body) for body in bodies[30:40]]
    # On the second host the block appears only in duplicates of one page, so it is not a repeat.
    pages += [
        ("http://b.example", f"{bodies[40]}<div id=n{n}>{advert}</div>")
        for n in range(12)
    ]
    pages += [("http://a.example", None), ("http://b.example", "short")]
    actual = extract(spark, pages, ExtractionSettings(shard_bytes=shard_bytes))
    expected = articles[:40] + [f"{articles[40]}\n{advert}"] * 12 + ["", "short"]
    assert [row.text for row in actual] == expected


@pytest.mark.parametrize("shard_bytes", [2**30, 2**21, 100_000])
def test_removes_boilerplate_from_large_pages_regardless_of_sharding(
    spark, shard_bytes
):
    rng = random.Random(4)
    notice = random_text(rng, 12)
    articles = [random_text(rng, 60) for _ in range(12)]
    script = f"<script>{'x' * 500_000}</script>"
    pages = [
        ("http://a.example", f"{script}<article><p>{article}<p>{notice}")
        for article in articles
    ]
    actual = extract(spark, pages, ExtractionSettings(shard_bytes=shard_bytes))
    assert [(row.text, row.n_repeated) for row in actual] == [
        (article, 1) for article in articles
    ]


def test_detects_repeats_across_all_pages_of_large_shard(spark):
    rng = random.Random(5)
    adverts = [random_text(rng, 6) for _ in range(2_200)]
    articles = [random_text(rng, 8) for _ in range(4_400)]
    pages = [
        ("//a.example", f"<p>{article}<p>{advert}")
        for article, advert in zip(articles, adverts * 2)
    ]
    actual = extract(spark, pages, ExtractionSettings(shard_bytes=2**30))
    assert [row.text for row in actual] == articles


def test_semantic_markup_removes_comments_and_notices_but_keeps_shared_articles(spark):
    rng = random.Random(1)
    notice = random_text(rng, 10)
    shared = [random_text(rng, 4), random_text(rng, 50)]

    def render_page(article, extra_html=""):
        return (
            f"<body class='has-sidebar'><header><h1>Site</h1></header><nav>{random_text(rng, 4)}</nav>"
            f"<main><article><header><h1>{article[0]}</h1></header><p>{article[1]}</p>{extra_html}"
            f"<div id=readerComments><article>{random_text(rng, 200)}</article></div></article>"
            f"<p>{random_text(rng, 6)}</p></main><aside>{random_text(rng, 9)}</aside><form>Search</form>"
        )

    articles = [
        shared,
        shared,
        *([random_text(rng, 4), random_text(rng, 50)] for _ in range(10)),
    ]
    pages = [
        ("http://news.example/", render_page(article, f"<p>{notice}</p>"))
        for article in articles
    ]
    pages += [("http://mirror.example/", render_page(shared)) for _ in range(5)]
    pages += [
        ("http://lone.example/", f"<form>{render_page(shared)}</form>"),
        (None, render_page(shared)),
    ]
    quoting_articles = [
        [random_text(rng, 4), random_text(rng, 50), notice] for _ in range(3)
    ]
    pages += [
        ("http://few.example/", render_page(article, f"<p>{notice}</p>"))
        for article in quoting_articles
    ]
    expected = [
        "\n".join(article) for article in articles + [shared] * 7 + quoting_articles
    ]
    assert [row.text for row in extract(spark, pages)] == expected


@pytest.mark.parametrize(
    "shard_bytes", [2**21, 5_000], ids=["whole hosts", "split hosts"]
)
def test_removes_notice_repeated_across_many_distinct_articles(spark, shard_bytes):
    rng, pages, expected = random.Random(6), [], []

    def add_page(host, parts, notice=None):
        body = "".join(f"<p>{part}</p>" for part in parts[1:])
        pages.append(
            (f"http://{host}.example", f"<article><h1>{parts[0]}</h1>{body}</article>")
        )
        expected.append("\n".join(part for part in parts if part != notice))

    notice, quote, headline, story = (
        random_text(rng, size) for size in (12, 12, 7, 80)
    )
    for page_count, notice_interval in (4, 1), (9, 1), (20, 2), (120, 3):
        for n in range(page_count):
            middle = (
                [notice] * (n % notice_interval == 0)
                + [random_text(rng, 30)]
                + [quote] * (n % 7 == 0)
            )
            add_page(
                f"of{page_count}",
                [random_text(rng, 5), random_text(rng, 40), *middle],
                notice,
            )
    for _ in range(6):
        add_page("revised", [random_text(rng, 5), story, random_text(rng, 10)])
        add_page("extended", [headline, story, random_text(rng, 200)])
    actual = extract(spark, pages, ExtractionSettings(shard_bytes=shard_bytes))
    assert [row.text for row in actual] == expected


def test_returns_one_row_per_edge_case_page(spark):
    long_text = random_text(random.Random(2), 60_000)
    rows = [
        (1, "http://a.example", None),
        (2, "http://a.example", ""),
        (None, None, None),
    ]
    rows += [(3, "no url at all", "plain text")] * 2 + [
        (4, "", "<nav>only a menu</nav>")
    ]
    rows += [(5, "http://a.example", "<div>" * 5_000 + long_text)]
    rows += [(6, "http://b.example", "&#" + "9" * 5_000)]
    texts = [
        "",
        "",
        "",
        "plain text",
        "plain text",
        "",
        long_text,
        "\N{REPLACEMENT CHARACTER}",
    ]
    result_df = extract_main_text(table(spark, "pages", rows))
    assert to_multiset(result_df, "page_id", "url", "text") == Counter(
        (*r[:2], t) for r, t in zip(rows, texts)
    )


# HTML templates and their expected main-text blocks. {h}, {a} and {b} are filled in per page.
LAYOUTS = {
    "wrapper named after its sidebar": (
        "<a href='#c'>Skip to content</a><div class='content-sidebar-wrap'><main><article>"
        "<h1>{h}</h1><p>{a}</article></main><div class=sidebar>{b}</div></div>",
        ["{h}", "{a}"],
    ),
    "wrapper named as furniture": (
        "<div class=sidebar-right><div><h1>{h}</h1><p>{a}</div><nav>{h}</nav></div>"
        "<div id=comments><h1>Comments</h1><article>{b}</article></div>",
        ["{h}", "{a}"],
    ),
    "article open for comments": (
        "<div>My site</div><article class='post comments-open'><h1>{h}</h1><p>{a}</article>",
        ["{h}", "{a}"],
    ),
    "named spans": (
        "<article><p>{a} closed at <span class=share-price>42 dollars</span> today"
        "<pre>{h} <span class=comment># note</span></pre></article>",
        ["{a} closed at 42 dollars today", "{h} # note"],
    ),
    "related work": (
        "<article><h1>{h}</h1><p>{a}</p><section id=related-work><h2>Related work</h2><p>{b}</p>"
        "</section><div class=share-this-story><a href=/s>Tell your friends</a></div></article>",
        ["{h}", "{a}", "Related work", "{b}"],
    ),
    "teaser after the story": (
        "<main><h1>{h}</h1><p>{b}</main><article><h1>Next</h1><p>{a}</article>",
        ["{h}", "{b}"],
    ),
    "entries under one headline": (
        "<main><h1>{h}</h1><article><p>{a}</article><article><p>{b}</article></main>",
        ["{h}", "{a}", "{b}"],
    ),
    "equal articles": (
        "<h1>{h}</h1><article><p>{a} one</article><article><p>two {a}</article>",
        ["{h}", "{a} one", "two {a}"],
    ),
    "section named after its heading": (
        "<article><h1>{h}</h1><section id=cookies><h2>Cookies</h2><p>{a}</section></article>",
        ["{h}", "Cookies", "{a}"],
    ),
    "sponsored story with long comments": (
        "<article class='post sponsored'><h1>{h}</h1><p>{b}</article><ol class=commentlist>{a}",
        ["{h}", "{b}"],
    ),
    "page in a form": (
        "<form><nav>Home</nav><h2>{h}</h2><p>{a}</p></form>",
        ["{h}", "{a}"],
    ),
    "header in main": (
        "<main><header><h1>{h}</h1></header><p>{a}</main>",
        ["{h}", "{a}"],
    ),
    "short paragraph outside the box": (
        "<div><p>{a}<p>{b}</div><p>{h}</p>",
        ["{a}", "{b}", "{h}"],
    ),
}


@pytest.mark.parametrize("count", [1, 30], ids=["lone pages", "whole hosts"])
def test_extracts_full_article_from_common_layouts(spark, count):
    rng, pages, expected = random.Random(7), [], []
    for page_index, (html, blocks) in enumerate([*LAYOUTS.values()] * count):
        parts = {
            "h": random_text(rng, 4),
            "a": random_text(rng, 60),
            "b": random_text(rng, 40),
        }
        pages.append(
            (f"http://{page_index % len(LAYOUTS)}.example", html.format(**parts))
        )
        expected.append("\n".join(blocks).format(**parts))
    assert [row.text for row in extract(spark, pages)] == expected


@pytest.mark.parametrize("bits_per_hop", [10, 1], ids=["direct", "through relays"])
def test_host_support_across_shards_matches_brute_force(
    spark, monkeypatch, bits_per_hop
):
    monkeypatch.setattr(shard_totals, "_BITS_PER_HOP", bits_per_hop)
    rng = random.Random(8)
    options = ExtractionSettings(min_repeat=4, shard_bytes=9_000)
    texts = [tuple(rng.choices("abcde", k=rng.randint(4, 30))) for _ in range(60)]
    pages = [(f"//{n % 2}.example", text) for n, text in enumerate(texts + texts[:20])]
    pages_df = table(
        spark,
        "pages",
        [(n, url, " ".join(text)) for n, (url, text) in enumerate(pages)],
    )
    with_totals_df = main_text._with_host_totals(
        *main_text._shard_pages(pages_df, options), options
    )
    distinct_pages = main_text._distinct_pages(with_totals_df).toArrow()
    actual = {}
    for shard_id in pc.unique(distinct_pages["shard"]):
        shard = main_text._Shard(
            distinct_pages.filter(pc.equal(distinct_pages["shard"], shard_id)), options
        )
        support, host_pages = shard.host_support()
        for page, page_support in zip(
            shard.rows["page"], np.split(support, shard.page_offsets[1:-1])
        ):
            actual[pages[page["page_id"].as_py()]] = page_support.tolist(), host_pages

    page_ngrams = {
        page: [page[1][n : n + 4] for n in range(len(page[1]) - 3)] for page in pages
    }
    page_counts = Counter(
        (url, ngram)
        for (url, _), ngrams in page_ngrams.items()
        for ngram in set(ngrams)
    )
    assert len(pc.unique(distinct_pages["shard"])) > 10 and len(distinct_pages) == len(
        page_ngrams
    )
    for (url, text), ngrams in page_ngrams.items():
        covering_ngrams = (ngrams[max(n - 3, 0) : n + 1] for n in range(len(text)))
        assert actual[url, text] == (
            [
                max(page_counts[url, ngram] for ngram in group)
                for group in covering_ngrams
            ],
            30,
        )


def test_duplicate_pages_do_not_skew_shards(spark):
    duplicates_df = table(
        spark, "pages", [(n, "//a.example", f"<p id=p{n}>Same") for n in range(9_000)]
    )
    shard_sizes_df = (
        main_text._shard_pages(duplicates_df, ExtractionSettings())[0]
        .groupBy("shard")
        .count()
    )
    assert max(size for _, size in shard_sizes_df.collect()) <= 1_024
    assert to_multiset(extract_main_text(duplicates_df), "text") == {("Same",): 9_000}
