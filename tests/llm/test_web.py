"""Web archives, main text and URL filter. All pages are made up for the test."""

import glob
import gzip
import hashlib
import math
from html.parser import HTMLParser

import pytest

from ticklab.llm.html import extract_text, main_text, page_texts
from pyspark.sql import functions as F

from ticklab.llm.urls import OUTLIERS, _shrunk, host_reputation, judge_urls, judged_pages
from ticklab.llm.warc import archived_pages, assemble_captures, read_records, write_archives

LONG = "WARC/1.1\r\nContent-Length: 7\r\n\r\n" + "é and text " * 100


def test_archives_restore_every_payload(spark, scratch_dir):
    pages = [(1, "http://a/b c\n", LONG), (2, None, LONG), (3, "http://c", LONG), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (8, "u", "\r\n\r\nWARC/1.0\r\n\r\n" + "x" * 200_000)]
    folder = f"{scratch_dir}/archives"
    write_archives(spark.createDataFrame([(*p, "x") for p in pages], "key long, url string, payload string, digest string").coalesce(2), folder)
    got = {r.record_id: r for r in assemble_captures(read_records(spark, folder)).collect()}
    assert len(got) == 8
    for key, _, payload in pages:
        r, full = got[f"<urn:capture:{key}:response>"], (payload or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(full), hashlib.sha1(full).hexdigest())
        assert r.type == ("revisit" if key in (1, 2) else "response")
        assert r.refers_to == ("<urn:capture:3:response>" if key in (1, 2) else None)
        assert bytes(r.payload) == (b"" if key in (1, 2) else full)
        assert [bytes(m.body) for m in r.metadata] == [f"capture: {key}".encode()] and len(r.requests) == 1
    assert got["<urn:capture:1:response>"].target_uri == "http://a/b%20c%20"


def test_every_page_is_archived(spark, sf001):
    pages = {p.page_id: (p.html or "").encode() for p in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in archived_pages(spark, sf001).collect()}
    assert got == {k: (len(v), hashlib.sha1(v).hexdigest()) for k, v in pages.items()}


def test_pages_without_an_id_are_archived(spark, scratch_dir):
    rows = [(None, "http://a", LONG), (None, "http://b", LONG), (None, "http://c", "short"), (4, "http://d", LONG), (5, "http://e", LONG)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/unnamed/pages.parquet")
    got = archived_pages(spark, f"{scratch_dir}/unnamed").collect()
    want = [(key, url, len(html.encode()), 1, 1) for key, url, html in rows]
    assert sorted(((r.page_id, r.target_uri, r.payload_bytes, r.n_requests, r.n_metadata) for r in got), key=lambda r: r[1]) == want


def test_plain_archives_are_read_alike_however_they_are_cut(spark, scratch_dir):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 40
    pages = [(i, f"http://a/{i}", f"{i} {inner if i % 3 else 'WARC/1.'}") for i in range(60)]
    write_archives(spark.createDataFrame(pages, "key long, url string, payload string").coalesce(2), f"{scratch_dir}/gzipped")
    for i, file in enumerate(glob.glob(f"{scratch_dir}/gzipped/*.gz")):
        with open(f"{scratch_dir}/plain-{i}.warc", "wb") as out:
            out.write(gzip.open(file).read())
    want = sorted(map(str, read_records(spark, f"{scratch_dir}/gzipped").collect()))
    assert len(want) == 180
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (usual, "1500b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            assert sorted(map(str, read_records(spark, f"{scratch_dir}/*.warc").collect())) == want
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_equal_payloads_refer_to_a_named_capture(spark, scratch_dir):
    for i, (keys, kinds) in enumerate([((None, 5), {"revisit": None, "response": 5}), ((None, None), {"response": None}), ((4, 4), {"response": 4})]):
        write_archives(spark.createDataFrame([(k, "u", LONG) for k in keys], "key long, url string, payload string"), f"{scratch_dir}/{i}")
        got = assemble_captures(read_records(spark, f"{scratch_dir}/{i}")).collect()
        assert {r.type for r in got} == set(kinds)
        assert all(r.refers_to == "<urn:capture:5:response>" for r in got if r.type == "revisit")


ARTICLE = "The story of the town is long and it has been told in many ways by the people who live there."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{ARTICLE}<p>Short&nbsp;end &amp; out.</article><footer>{ARTICLE}</footer>", f"Title\n\n{ARTICLE}\n\nShort end & out."),
        (f"<div class='cookie-notice'>{ARTICLE}</div><div>{ARTICLE}<br>\n more</div><div id=comments><p>{ARTICLE}</p></div>", f"{ARTICLE} more"),
        (f"<script>var t='</p>';</script><style>p{{}}</style><!-- {ARTICLE} --><p>{ARTICLE}</p><form><p>{ARTICLE}</p></form>", ARTICLE),
        ("<article><p>Only a line.</p></article>", "Only a line."),
        (f"<ul><li><a href='/a'>{ARTICLE}</a></li></ul><p>{ARTICLE}</p>", ARTICLE),
        ("plain & simple", "plain & simple"),
        ("<p title='a>b'>x < y</p", "x < y"),
        ("", ""),
        (None, ""),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title><meta charset=utf-8><body><p>{ARTICLE}</p>",
        f"<head><title>T</title><p>{ARTICLE}</p>",
        f"<div><svg class='icon' /></div><p>{ARTICLE}</p><svg><text>Icon</text></svg>",
        f"<div><button>Menu</div><p>{ARTICLE}</p><button><div>Close</div></button>",
        f"<select><option>One<option>Two<p>{ARTICLE}</p>",
        f"<object data=x><p>{ARTICLE}</p>",
        f"<p>{ARTICLE[:30]}<button><div>Menu</div></button>{ARTICLE[30:]}</p><svg><g><svg></svg>Icon</g></svg>",
        f"<p>{ARTICLE}</p><script>{ARTICLE}",
    ],
)
def test_hidden_elements_end_where_html_ends_them(page):
    assert main_text(page) == ARTICLE


WIDGET = "<div class='elementor-widget elementor-widget-text-editor'>"


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<form id=aspnetForm><div class=menu>Home</div><div><h1>Title</h1><p>{ARTICLE}</p></div><div class=comments>{ARTICLE * 9}</div></form>", f"Title\n\n{ARTICLE}"),
        (f"<form id=aspnetForm><div><p>{ARTICLE}</p></div><form class=search><p>Search here</p></form></form>", ARTICLE),
        (f"{WIDGET}<p>{ARTICLE}</p></div>{WIDGET}<p>{ARTICLE}</p></div><div class=comments>{ARTICLE * 9}</div>", f"{ARTICLE}\n\n{ARTICLE}"),
        (f"<div class='sidebar-right'><article><p>{ARTICLE}</p></article><div class=sidebar><p>{ARTICLE}</p></div></div>", ARTICLE),
        (f"<div class='sidebar-right'><article><p>{ARTICLE}</p></article></div><div class=related><article><p>{ARTICLE * 9}</p></article></div>", ARTICLE),
        (f"<div class='comments-open'><main><p>{ARTICLE}</p></main><div id=comments><p>{ARTICLE * 9}</p></div></div>", ARTICLE),
    ],
)
def test_wrappers_of_the_main_text_keep_it(page, text):
    assert main_text(page) == text


POLISH = "Miasto leży nad rzeką, a jego mieszkańcy od dawna opowiadają sobie wiele różnych historii o dawnych czasach."
CHINESE = "这座城市的历史很长，住在那里的人们用许多不同的方式讲述它的故事。"
INGREDIENTS = "200 g flour, 2 eggs, 1 pinch salt, 300 ml milk, 50 g butter, 3 apples, 1 lemon, 20 g sugar"
MENU = "<ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul>"


@pytest.mark.parametrize(
    "page, text",
    [
        (f"{MENU}<p>{POLISH}</p><p>Koniec.</p>", f"{POLISH}\n\nKoniec."),
        (f"{MENU}<p>{CHINESE}</p>", CHINESE),
        (f"{MENU}<p>{INGREDIENTS}</p>", INGREDIENTS),
        (f"{MENU}<p>{ARTICLE}</p><p>{INGREDIENTS}</p>", f"{ARTICLE}\n\n{INGREDIENTS}"),
        (f"<div class=cookies>{ARTICLE}</div>{MENU}<p>{POLISH}</p>", POLISH),
        (f"{WIDGET}<p>{POLISH}</p></div>{WIDGET}<p>{CHINESE}</p></div>", f"{POLISH}\n\n{CHINESE}"),
        (f"<article><p>{ARTICLE}</p><p><a href=x>See the other story</a></p><p>{ARTICLE}</p><p><a href=y>Next story</a></p></article>", f"{ARTICLE}\n\nSee the other story\n\n{ARTICLE}"),
        (f"<p>{ARTICLE}</p><ol class=commentlist><li>{ARTICLE}</ol><div id=usercomments><p>{ARTICLE}</div>", ARTICLE),
        (f"<p>{ARTICLE}</p><div hidden><p>{ARTICLE}</p></div><p class='not hidden'>{ARTICLE}</p>", f"{ARTICLE}\n\n{ARTICLE}"),
    ],
)
def test_main_text_in_any_language_without_comments_or_hidden_parts(page, text):
    assert main_text(page) == text


class ArticleReader(HTMLParser):
    """The blocks of a page's article, read by the standard library's parser."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks, self.inside = [""], False

    def handle_starttag(self, tag, attributes):
        self.inside |= tag == "article"
        if tag in ("p", "h1", "h2", "ul", "li", "table", "tr", "td", "div"):
            self.blocks.append("")
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        if tag in ("p", "h1", "h2", "ul", "li", "table", "tr", "td", "div"):
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


def test_texts_equal_those_of_another_parser(spark, sf01):
    got = {r.page_id: r.text for r in page_texts(spark, sf01).collect()}
    for page in spark.read.parquet(f"{sf01}/pages.parquet").where("html LIKE '%<article>%'").collect():
        reader = ArticleReader()
        reader.feed(page.html)
        reader.close()
        assert got[page.page_id] == "\n\n".join(" ".join(b.split()) for b in reader.blocks if b.strip()), page.page_id


def test_all_pages_have_text(spark, sf001):
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) > 0 for r in rows)
    pages = spark.createDataFrame([(1, None, "<p>" * 50_000, "t")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, None, "", 0)]


def test_rules_then_reputation(spark):
    urls = [
        "HTTP://A.org/x", "http://example.org/es/1?q", "http://sub.EXAMPLE.org/en/12", "http://notexample.org/en/1", "http://x.com/de/",
        "http://x.com/fr/1", "http://bad.net/1", "http://new.bad.net/2", "http://good.net#/a", None, "no host", "http://x.com",
    ]
    pages = [(i, u, i, "r") for i, u in enumerate(urls)] + [(100 + i, "http://bad.net/p", 100 + i, "r") for i in range(60)]
    pages += [(200 + i, "http://good.net/p", 200 + i, "r") for i in range(60)]
    labels = [(100 + i, 0) for i in range(60)] + [(200 + i, 1) for i in range(60)] + [(200, 1), (None, 0)]
    pages = spark.createDataFrame(pages, "page_id long, url string, key long, rule string")
    labels = spark.createDataFrame(labels, "key long, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, labels).collect()}
    assert len(got) == 132
    assert [got[i] for i in range(12)] == [
        ("a.org", "/x", "org/", "allow"),
        ("example.org", "/es/1", "example.org/es/", "block"),
        ("sub.example.org", "/en/12", "example.org/en/1", "block"),
        ("notexample.org", "/en/1", "org/", "allow"),
        ("x.com", "/de/", "com/de/", "block"),
        ("x.com", "/fr/1", "com/fr/", "allow"),
        ("bad.net", "/1", None, "block"),
        ("new.bad.net", "/2", None, "block"),
        ("good.net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("x.com", "", None, "allow"),
    ]
    assert judge_urls(pages.limit(0), labels).collect() == []


def test_every_page_is_judged(spark, sf001):
    got = judged_pages(spark, sf001)
    assert got.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert got.count() == spark.read.parquet(f"{sf001}/pages.parquet").count()


def test_posteriors_equal_those_of_the_mixed_prior(spark):
    rows = [(0, 0, 0.9), (3, 0, 0.9), (3, 3, 0.9), (300, 0, 0.9), (40, 30, 0.5), (1000, 990, 0.999)]
    got = _shrunk(spark.createDataFrame(rows, "n long, good long, parent double"), "parent", "share").collect()
    beyond = sum(n * (g / n - p) ** 2 - p * (1 - p) for n, g, p in rows if n)
    weight = 1 / min(0.5, max(1e-6, beyond / sum(p * (1 - p) * (n - 1) for n, _, p in rows if n))) - 1

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    for r, (n, good, p) in zip(got, rows):
        parts = []
        for part, a, b in ((1 - OUTLIERS, weight * p, weight * (1 - p)), (OUTLIERS, 1, 1)):
            x, y = a + good, b + n - good
            parts.append((part * math.exp(log_beta(x, y) - log_beta(a, b)), x / (x + y), x * (x + 1) / (x + y) / (x + y + 1)))
        total = sum(w for w, _, _ in parts)
        mean, square = (sum(t[0] * t[k] for t in parts) / total for k in (1, 2))
        assert (r.share, r.share_deviation) == pytest.approx((mean, math.sqrt(square - mean**2)), rel=1e-6)


def test_a_bad_host_stands_out_among_many_good_ones(spark):
    good = spark.range(1_000_000).select(F.concat(F.lit("h"), F.col("id") % 500_000, F.lit(".com")).alias("host"), (F.hash("id") % 10 != 0).cast("int").alias("good"))
    bad = spark.range(300).select(F.lit("bad.com").alias("host"), F.lit(0).alias("good"))
    few = spark.range(3).select(F.lit("few.com").alias("host"), F.lit(0).alias("good"))
    hosts = host_reputation(good.union(bad).union(few))
    bounds = {r.host: r.upper_bound for r in hosts.where("host in ('bad.com', 'few.com')").collect()}
    assert bounds["bad.com"] < 0.05 and bounds["few.com"] > 0.5
    assert hosts.where("upper_bound < 0.5").count() == 1


def test_hosts_below_a_shared_suffix_have_reputations_of_their_own(spark):
    pages = [(f"{name}.blogs.example.net", good) for name, good in (("bad", 0), ("fine", 1)) for _ in range(50)] + [("new.blogs.example.net", None)]
    pages = spark.createDataFrame(pages, "host string, good int")
    own = {r.host.split(".")[0]: r.reputation for r in host_reputation(pages, ["blogs.example.net"]).collect()}
    assert own["bad"] < 0.1 and own["fine"] > 0.9 and 0.3 < own["new"] < 0.7
