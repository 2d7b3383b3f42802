"""Page operators on small rows made up for these tests."""

import math
import re
import zlib
from collections import Counter

from cadenza.llm import url_filter, warc


def test_archives_round_trip(spark, tmp_path):
    pages = ["a" * 2000, "a" * 2000, None, "", "x\r\n\r\ny\r\n", "\r\n\r\n", "é" * 900, "é" * 900, "b", "b"]
    rows = spark.createDataFrame([(i, None if i == 4 else f"http://x/{i}", h) for i, h in enumerate(pages)],
                                 "page_id long, url string, html string").coalesce(2)
    warc.write_streams(warc.with_copies(rows), f"{tmp_path}/streams")
    index = warc.normalise(spark, f"{tmp_path}/streams", f"{tmp_path}/out").collect()
    assert len(index) == len(pages)
    for entry in index:
        with open(f"{tmp_path}/out/archives/{entry.archive}", "rb") as archive:
            archive.seek(entry.offset)
            member = zlib.decompressobj(31)
            record = member.decompress(archive.read(entry.length))
        assert member.eof and not member.unused_data and entry.record_id.encode() in record
    got = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/out/archives").collect()}
    for i, html in enumerate(pages):
        row = got[f"<urn:page:{i}>"]
        assert row.payload_bytes == len((html or "").encode())
        assert row.refers_to == {0: "<urn:page:1>", 6: "<urn:page:7>"}.get(i)
        assert row.refers_to or bytes(row.payload) == (html or "").encode()


def test_rules_and_word_model(spark):
    urls = ["https://Blog.example.org/es/1?q", "http://a.example.org/en/12", "http://a.example.org/fr/", "http://x.com/de/1",
            "x.com/de", None, "http://bestcasino.net/", "http://quiet-garden.net/a#b", "http://casino-best.net", "http://best.net/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("blog.example.org", "/es/1", "example.org/es/", "block")
    assert [got[i].rule for i in range(1, 6)] == ["example.org/en/1", "org/", "com/de/", None, None]
    assert got[5].host == "" and got[5].verdict == "allow"
    assert got[6].verdict == "block" and got[7].verdict == "allow" and got[7].path == "/a"


def test_run_together_names_are_segmented():
    words = [(0, 4, 1.0), (4, 10, 1.0), (7, 10, 1.0), (4, 7, 3.0)]
    assert url_filter.segment("freegarden", words, 9.0) == ["free", "garden"]
    assert url_filter.segment("xfree", [(1, 5, 1.0)], 9.0) == ["free"] and url_filter.segment("abc", [], 9.0) == []


def test_verdicts_match_plain_naive_bayes(spark):
    urls = [f"http://{a}{b}.{c}/{d}" for a in ("casino", "tea", "best") for b in ("", "-house", "house") for c in ("net", "biz")
            for d in ("", "win/jackpot" if a == "casino" else "garden", "q" * 5000)] + ["http://jackpotwin.net/", "http://tea.net/win"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate([*urls, urls[0], "", None])], "page_id long, url string, name int")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert len(got) == len(urls) + 3
    # Every name of these addresses is cut at its known words, which are easy to list here.
    known = ["casino", "tea", "best", "house", "net", "biz"]

    def words(text):
        return re.findall("|".join(known), text)

    distinct = {u: words(u.split("://")[1]) for u in urls}
    blocked = {u: "casino" in u.split("/")[2] for u in urls}
    bad, good = (Counter(w for u, ws in distinct.items() if blocked[u] == b for w in ws) for b in (True, False))
    every = set(bad) | set(good)
    total = [sum(c[w] + url_filter.SMOOTHING for w in every) for c in (bad, good)]
    odds = {w: math.log((bad[w] + .1) / total[0]) - math.log((good[w] + .1) / total[1]) for w in every}
    prior = math.log((sum(blocked.values()) + 1) / (len(urls) - sum(blocked.values()) + 1))
    for i, url in enumerate(urls):
        assert abs(got[i].score - prior - sum(odds[w] for w in distinct[url])) < 1e-9, url
        assert got[i].verdict == ("block" if got[i].score > 0 else "allow")
    assert got[len(urls) + 1].verdict == got[len(urls) + 2].verdict == "allow"
    assert url_filter.filter_urls(pages.limit(0)).count() == 0
