import random
import re

from paylens.llm.url_filter import RULES, Rule, alias_links, filter_pages, page_verdicts


def plain_verdict(url):
    """Host, path and longest fitting rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://COM/", "https://Example.com/en/1?x=/", "http://www.example.com/en/", "http://a.www.example.com/en/x#y",
            "http://example.com/en", "http://example.com?/en/", "x://y.net/es/://z", "http://badexample.com/en/", "http://a.org/fr/", "http://net/fr/1", "http://com"]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls + urls[:7])], "page_id long, url string, html string, rule string")
    for r in filter_pages(pages).collect():
        host, path, rule, verdict = plain_verdict(r.url)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow"), r
    assert filter_pages(pages).count() == len(urls) + 7
    assert filter_pages(pages.limit(0)).count() == 0


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    # Pages made up for the test.
    canonical = lambda to: f'<head><LINK rel="canonical" href="{to}"></head>'
    refresh = lambda to: f"<meta http-equiv='refresh' content='0; url={to}'>"
    pages = [
        (1, "http://bad.org/a", ""), (2, "http://b.org/1", canonical("https://bad.org/a#top")), (3, "http://c.org/1", refresh("http://b.org/1?utm_source=x")),
        (4, "http://good.org/", canonical("http://bad.org/a2")), (5, "http://bad.org/a2", ""), (6, "http://d.org/", canonical("http://good.org/")),
        (7, "http://e.org/x", canonical("/y")), (8, "http://e.org/y", ""), (9, "https://b.org/1", ""), (10, None, canonical("http://bad.org/a")),
    ]
    # Targets that are no pages themselves count as well.
    pages += [(11, "http://f.org/1", canonical("http://bad.org/never/crawled")), (12, "http://g.org/1", refresh("http://h.org/?a=1")), (13, "http://h.org/2", canonical("http://h.org/?a=1")), (14, "http://h.org/2", refresh("//x.bad.org/"))]
    rules = [Rule("block", "bad.org"), Rule("allow", "good.org")]
    found = filter_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert len(found) == len(pages)
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 2, 3, 5, 9, 11, 12, 13, 14}
    assert {r.page_id for r in found if r.rule} == {1, 4, 5}


def test_groups_equal_a_plain_search(spark):
    """Random links between made-up pages: who reaches a blocked address and no allowed one is blocked."""
    draw = random.Random(5)
    sites = [f"{kind}{i}.org/" for i in range(60) for kind in ("bad", "good", "x", "y", "z", "u")]
    pages = [(i, f"http://{site}", f'<link rel="canonical" href="https://{draw.choice(sites)}">' if draw.random() < 0.6 else None) for i, site in enumerate(sites) if i % 5]
    rules = [Rule("block", f"bad{i}.org") for i in range(0, 60, 2)] + [Rule("allow", f"good{i}.org") for i in range(0, 60, 6)]
    near = {s: {s} for s in sites}
    for _, url, html in pages:
        if html:
            one, other = url[7:], html.split("https://")[1][:-2]
            group = near[one] | near[other]
            near |= {s: group for s in group}
    ruled = {r.host + "/": r.verdict for r in rules}
    expected = {i: ruled.get(url[7:]) or ("block" if {ruled.get(s) for s in near[url[7:]]} >= {"block"} and "allow" not in {ruled.get(s) for s in near[url[7:]]} else "allow") for i, url, _ in pages}
    found = filter_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.page_id: r.verdict for r in found.collect()} == expected and set(expected.values()) == {"allow", "block"}


def test_links_lead_where_browsers_go(spark):
    # Links made up for the test, on the page http://e.org/a/b.html?q=1#top.
    wanted = {
        "https://x.net/1": "x.net/1", "//www.other.net/x": "www.other.net/x", "/y": "e.org/y", "next.html": "e.org/a/next.html", "./n": "e.org/a/n",
        "../up/": "e.org/up/", "../../..": "e.org/", "?p=2": "e.org/a/b.html?p=2", "c?u=http://x.net/": "e.org/a/c?u=http://x.net/", "#part": "e.org/a/b.html?q=1", "mailto:a@e.org": None,
    }
    link = lambda to: f'<link rel="canonical" href="{to}">'
    pages = [("http://e.org/a/b.html?q=1#top", "".join(map(link, wanted))), ("http://f.org", link("first.html"))]
    found = [tuple(r) for r in alias_links(spark.createDataFrame(pages, "url string, html string")).collect()]
    assert found == [("e.org/a/b.html?q=1", to) for to in wanted.values()] + [("f.org", "f.org/first.html")]


def test_sample_pages_without_python(spark, data_dir):
    result = page_verdicts(spark, f"{data_dir}/sf0.01")
    assert not re.search("Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString())
    urls = dict(map(tuple, spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("page_id", "url").collect()))
    found = result.collect()
    assert sorted(r.page_id for r in found) == sorted(urls)
    for r in found:
        host, path, rule, verdict = plain_verdict(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ("allow", "block") and verdict in (None, r.verdict)
