"""URL rules and trust between hosts on rows made up for the test."""

import pytest

from librarium.llm import hosts, queries


def test_rules_and_hosts(spark):
    pages = [(1, "https://WWW.Example.com/en/a?x#y", None), (2, "http://a.example.com/en/x", ""), (3, "http://example.com/fr", None),
             (4, "http://b.net/es/1#/fr/", None), (5, "http://b.net/esx", None), (6, None, None), (7, "no scheme/en/", ""), (8, "x://?q", ""),
             (8, "x://?q", ""), (9, "http://notexample.org/en/", ""), (10, "http://com/", "")]
    found = {r.page_id: r for r in hosts.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                                     queries.URL_RULES).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in found.items()} == {
        1: ("www.example.com", "/en/a", "www.example.com/en/"), 2: ("a.example.com", "/en/x", "example.com/en/"),
        3: ("example.com", "/fr", "com/"), 4: ("b.net", "/es/1", "net/es/"), 5: ("b.net", "/esx", None), 6: ("", "", None),
        7: ("", "", None), 8: ("", "", None), 9: ("notexample.org", "/en/", None), 10: ("com", "/", "com/")}
    # b.net has a blocked page and no trusted one.
    assert {i: r.verdict for i, r in found.items()} == {1: "allow", 2: "block", 3: "allow", 4: "block", 5: "block", 6: "allow",
                                                        7: "allow", 8: "allow", 9: "allow", 10: "allow"}


def test_trust_follows_links_and_distrust_goes_back(spark):
    edges = [("good", "friend", 1.0), ("friend", "far", 1.0), ("fan", "bad", 3.0), ("fan", "other", 1.0)]
    seeds = [("good", 1, 0), ("bad", 0, 1), ("alone", 0, 0)]
    found = {r.host: r for r in hosts.spread_trust(spark.createDataFrame(edges, "src string, dst string, weight double"),
                                                   spark.createDataFrame(seeds, "host string, trusted long, blocked long")).collect()}
    trust = 0.5 * 0.3
    assert found["good"].trust == pytest.approx(trust) and found["friend"].trust == pytest.approx(0.7 * trust)
    assert found["far"].trust == pytest.approx(0.49 * trust)
    assert found["fan"].distrust == pytest.approx(0.7 * trust) and "other" not in found and "alone" not in found


def test_links_between_hosts(spark):
    pages = [("a.example.org", '<a href="https://B.org/x">1</a><a HREF=//c.org>2</a><a href="/own">3</a>'), ("b.org", None)]
    edges = {(r.src, r.dst) for r in hosts.host_edges(spark.createDataFrame(pages, "host string, html string")).collect()}
    assert edges == {("a.example.org", "b.org"), ("a.example.org", "c.org"), ("a.example.org", "example.org"), ("example.org", "a.example.org")}
