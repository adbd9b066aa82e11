import random

from squall.llm.url_filter import Rule, judge

RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]
SCHEMA = "page_id long, url string, host int, Verdict string, suffix string"


def plain(url):
    """Host, path, and the longest fitting rule with its verdict."""
    _, mark, rest = (url or "").partition("://")
    stop = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:stop])
    path = rest[stop:].split("?")[0].split("#")[0] if mark else ""
    best = (None, None)
    for rule in RULES:
        own, start = rule.address.split("/", 1)
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start) and len(rule.address) > len(best[0] or ""):
            best = rule.address, rule.verdict
    return host, path, *best


def check(rows, urls):
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    for row in rows:
        host, path, rule, verdict = plain(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


def judged(spark, urls):
    return judge(spark.createDataFrame([(i, url, 7, "clash", None) for i, url in enumerate(urls)], SCHEMA), RULES)


def test_rules_and_parts_equal_plain_python(spark):
    """Made-up URLs of all shapes, repeated ones among them."""
    rng = random.Random(7)
    hosts = ["example.net", "EXAMPLE.com", "a.b.example.com", "notexample.net", "x.org", "org", "net", "", "Ünï.example.net", "u:p@x.net:80"]
    paths = ["", "/", "/en", "/en/", "/en/a://b", "/de/1?x=/fr/", "?q=/de/", "#/en/", "/fr/é\n/x#?", "/fr/" + "long/" * 3000]
    urls = [None, "", "://", "no scheme", "http:/example.net/en/", "\n://net/"]
    urls += [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)]
    rows = judged(spark, urls)
    assert rows.columns == ["page_id", "url", "suffix", "host", "path", "rule", "verdict"]
    check(rows.collect(), urls)


def test_tables_without_labels_or_rows(spark):
    urls = [None, "http://example.com/en/", "http://example.com/en/"]
    rows = judged(spark, urls).collect()
    check(rows, urls)
    assert {r.verdict for r in rows} == {"allow"}
    assert judged(spark, []).count() == 0


def test_trees_learn_from_labelled_urls(spark):
    """Made-up URLs where blocked ones are long and full of digits; the rest of the host is judged by that."""
    rng = random.Random(8)
    long = lambda: "".join(rng.choices("0123456789", k=40)) + "?a=1&b=2"
    rules = [Rule("block", "site.test/bad/"), Rule("allow", "site.test/ok/")]
    urls = [f"http://site.test/{part}{tail}" for _ in range(150) for part, tail in
            (("bad/", long()), ("ok/", "page"), ("new/", long()), ("new/", "text"))]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in judge(table, rules).where("rule is null").collect():
        assert row.verdict == ("block" if "?" in row.url else "allow")
