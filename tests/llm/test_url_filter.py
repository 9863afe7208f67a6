"""Rules for web addresses against a plain version, and the classifier on hosts it never saw."""

import pytest

from trestle.llm.url_filter import RULES, example_urls, train, url_verdicts


@pytest.fixture(scope="module")
def model(spark):
    return train(example_urls(spark))


def parts(url):
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return host.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), slash + path


def longest_rule(host, path):
    fitting = [r for r in RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return max(fitting, key=len, default=None)


def test_rules_and_parts_match_a_plain_version(spark, model):
    urls = ["http://a.example.org/es/1", "https://Example.ORG/en/12?x=/y", "http://example.org/en/2#1", "http://org", "http://org/"]
    urls += ["http://badexample.org/es/", "http://x.com/fr/", "ftp://x.com/de/1", "http://xcom/de/", "//x.com/de/", None, "", "://", "a://b://c/d"]
    urls += ["http://É.Com/fr\n/x", "http://x.com?/fr/", "http://x.org/" + "a" * 50_000]
    rows = [(i, u, "own", 5) for i, u in enumerate(urls)]
    found = url_verdicts(spark.createDataFrame(rows, "page_id int, url string, host string, score int"), model, RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in found} == {i: (*parts(u), longest_rule(*parts(u))) for i, u in enumerate(urls)}
    assert all(r.verdict == RULES[r.rule] for r in found if r.rule)
    assert all(r.verdict == "allow" for r in found if not r.host and not r.path)


def test_unseen_hosts(spark, model):
    blocked = ["http://royal-casinos.example.net/en/1", "https://www.adult-films.example.com", "http://example.net/porn/1.html"]
    wanted = ["http://tiontion.example.net/en/7817?utm_source=feed", "https://www.wikipedia.net", "https://news.example.net/de/99.html"]
    urls = spark.createDataFrame([(u,) for u in blocked + wanted], "url string")
    found = {r.url: r.verdict for r in url_verdicts(urls, model, {}).collect()}
    assert found == dict.fromkeys(blocked, "block") | dict.fromkeys(wanted, "allow")
