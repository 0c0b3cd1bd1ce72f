from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pytest

from civicprep.functions import anchors
from civicprep.operators import harvest
from civicprep.plans import harvest_jobs as hj


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.out, self.cur = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            d = dict(attrs)
            self.cur = [d.get("href"), "", "href" in d]

    def handle_endtag(self, tag):
        if tag == "a" and self.cur is not None:
            if self.cur[2]:
                self.out.append((self.cur[0] or "", self.cur[1].strip()))
            self.cur = None

    def handle_data(self, data):
        if self.cur is not None:
            self.cur[1] += data

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def _brute(spark, data_dir):
    pages = sorted(spark.read.parquet(f"{data_dir}/web_pages.parquet").collect(), key=lambda r: r.url)
    seen, out = set(), []
    for p in pages:
        parser = _Anchors()
        parser.feed(p.html)
        for href, text in parser.out:
            if "LIFE_EXPECTANCY" in href.upper() and ".CSV" in href.upper():
                url = urljoin(p.url, href)
                if url not in seen:
                    seen.add(url)
                    out.append((text, url, ".CSV"))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_links_match_html_parser(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in hj.life_links_harvest(spark, data_dir).collect()]
    assert got == _brute(spark, data_dir)
    names = {r.url: (r.link_number, r.filename) for r in hj.url_file_names(spark, data_dir).collect()}
    for i, (_, url, ftype) in enumerate(got, start=1):
        seg = urlsplit(url).path.split("/")[-1]
        exp = seg if seg and "." in seg else f"file_{i}{ftype}"
        assert names[url] == (i, exp)


@pytest.mark.parametrize("page, found", [
    ('<a name="top"><a href="x.csv">One</a>', [("x.csv", "One")]),
    ('<A HREF = x.csv class=y>One<br>two <b>&amp;</b> 3</A>', [("x.csv", "Onetwo & 3")]),
    ("<!-- <a href='no.csv'>no</a> --><a title='a > b href=no' href='x.csv'>One<!-- no --></a>", [("x.csv", "One")]),
    ('<a href="a.csv">One <a href="b.csv"> Two', [("a.csv", "One"), ("b.csv", "Two")]),
    ('<a href>One</a><abbr href="no">no</abbr><a data-href="no">no</a>', [("", "One")]),
    ("", []), (None, []),
])
def test_anchors_of_unusual_pages(page, found):
    assert [a[1:] for a in anchors.anchors(page)] == found


def test_hrefs_are_decoded_and_malformed_links_left_out(spark):
    page = """<a href="f?a=1&amp;copy=2&copy=3#L_X.CSV">One</a> <a href="http://[L_X.csv">bad</a> <a href="//[/L_X.csv">bad too</a>
        <a href="L&#95;X.csv">not as written</a> <a href=" g/L_X.csv ">Two</a>"""
    pages = spark.createDataFrame([("http://a.test/d/", page), ("http://b.test/", None)], "url string, html string")
    got = sorted((r.pos, r.url, r.link_text) for r in harvest.data_links(pages, "L_X", ".CSV").collect())
    assert got == [(0, "http://a.test/d/f?a=1&copy=2&copy=3#L_X.CSV", "One"), (4, "http://a.test/d/g/L_X.csv", "Two")]


def test_downloads_keep_files_of_one_name_and_record_failures(spark, out_dir):
    def transport(url, timeout):
        if "gone" in url:
            raise OSError("x" * 300)
        return url.encode()

    urls = ["http://a.test/1/data.csv", "http://a.test/2/data.csv", "http://a.test/gone.csv"]
    named = spark.createDataFrame([(u, u.rsplit("/", 1)[1]) for u in urls], "url string, filename string")
    got = {r.url: r for r in harvest.download(named, transport, out_dir).collect()}
    assert [bytes(got[u].content).decode() for u in urls[:2]] == urls[:2]
    assert (got[urls[2]].status, got[urls[2]].error) == ("failed", "x" * 300)
