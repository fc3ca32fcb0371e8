import re
from itertools import product

from service_adoption.llm import url_filter

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/es/ok", "allow"), ("com/fr/", "allow"),
         ("a.com/fr/x", "block"), ("com/de/", "block"), ("com/de/", "allow"), ("b.example.org/", "block")]


def brute_force(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for rule, verdict in RULES:
        rule_host, _, rest = rule.partition("/")
        if ("." + host).endswith("." + rule_host) and path.startswith("/" + rest):
            fits.append((len(rule), len(rule_host), rule, verdict))
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_longest_rule_wins_as_by_brute_force(spark):
    hosts = ["org", "x.org", "Example.ORG", "b.example.org", "c.b.example.org", "notexample.org", "a.com", "q.a.com", "com", ""]
    paths = ["", "/", "/es", "/es/", "/es/okay", "/fr/", "/fr/xyz?es", "/de/1#top", "/de\x7f", "/é/ü"]
    urls = [f"https://{h}{p}" for h, p in product(hosts, paths)] + [None, "", "no scheme", "http://", "://x.org/", "http://a.com/fr/x"] * 2
    pages = spark.createDataFrame([(i, u, "html", "clash") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    got = url_filter.judge_urls(pages, url_filter.rule_table(spark, RULES), salts=3).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {i: brute_force(u) for i, u in enumerate(urls)}
    assert len(got) == len(urls)


def test_no_pages_and_no_rules(spark):
    rules = url_filter.rule_table(spark, RULES)
    empty = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(empty, rules).count() == 0
    page = spark.createDataFrame([(1, "http://x.org/")], "page_id long, url string")
    assert url_filter.judge_urls(page, rules.limit(0), "block").first().verdict == "block"
