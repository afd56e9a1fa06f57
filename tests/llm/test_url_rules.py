"""Address rules: parts of an address, stated rules and mined ones."""

from seqframe.llm import url_rules

STATED = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}


def judged(spark, urls, rules):
    rows = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    return {r.url: r for r in url_rules.judge(rows, rules, STATED).collect()}


def no_rules(spark):
    return url_rules.mine_rules(spark.createDataFrame([], "url string, unwanted boolean"))


def test_parts_and_stated_rules(spark):
    want = {
        "http://WWW.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?a=/es/": ("example.org", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = judged(spark, list(want), no_rules(spark))
    assert {u: (r.host, r.path, r.rule, r.verdict) for u, r in got.items()} == want


def test_combinations_are_mined(spark):
    """`bets` and `free` are harmless alone; together they are unwanted."""
    rows = []
    for i in range(60):
        rows += [
            (f"http://free-bets.example.com/en/{i}", True), (f"http://free.example.com/en/{i}", False),
            (f"http://bets.example.com/en/{i}", False), (f"http://news.example.net/de/{i}", i % 9 == 0), (None, True),
        ]
    rules = url_rules.mine_rules(spark.createDataFrame(rows, "url string, unwanted boolean"))
    tokens = {tuple(r.tokens) for r in rules.collect()}
    assert ("host:bets", "host:free") in tokens and not any({"host:bets", "host:free"} - set(t) for t in tokens)
    got = judged(spark, ["http://bets.free.example.net/", "http://free.example.net/", "http://bets.example.com/x", "y" * 50_000], rules)
    assert [r.verdict for r in got.values()].count("block") == 1
    assert got["http://bets.free.example.net/"].verdict == "block"


def test_small_hosts_count_in_large_tables(spark):
    """50 unwanted pages are under 0.2 % of all, 9 are too few by themselves."""
    url = "concat('http://{}.example.com/en/', id) as url"
    rows = spark.range(30_000).selectExpr(url.format("news"), "false as unwanted")
    for host, pages in [("small", 50), ("tiny", 9)]:
        rows = rows.union(spark.range(pages).selectExpr(url.format(host), "true as unwanted"))
    rules = url_rules.mine_rules(rows)
    assert [tuple(r) for r in rules.collect()] == [(["host:small"], 1.0, "host:small")]
    urls = [f"http://{host}.example.com/x" for host in ("small", "tiny", "news")]
    assert [judged(spark, urls, rules)[u].verdict for u in urls] == ["block", "allow", "allow"]


def test_words_that_always_come_together_are_mined_once(spark):
    """Thirty common words would make a billion combinations; each of them alone still counts."""
    path = "/".join(f"w{chr(97 + i // 10)}{chr(97 + i % 10)}" for i in range(30))
    rows = [(f"http://x.net/{path}/{i}", True) for i in range(40)] + [(f"http://x.net/good/{i}", False) for i in range(40)]
    rules = url_rules.mine_rules(spark.createDataFrame(rows, "url string, unwanted boolean"))
    urls = ["http://y.net/wac", "http://y.net/wcj/other", "http://x.net/good", "http://y.net/w"]
    got = judged(spark, urls, rules)
    assert [got[u].verdict for u in urls] == ["block", "block", "allow", "allow"]
