"""URL filters against a plain search of all rules for each URL."""

import random

from ledgerlake.llm.urlrules import judge_urls

RULES = "host string, path string, verdict string"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    return host, rest[cut:].split("?")[0].split("#")[0]


def decide(url, rules):
    host, path = parts(url)
    fit = [r for r in rules if r[0] and r[2] and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1] or "")]
    best = max(fit, key=lambda r: (r[0].count("."), len(r[1] or ""), r[2]), default=None)
    return (host, path, best and best[0] + (best[1] or ""), best[2] if best else "allow")


def judged(spark, urls, rules):
    df = spark.createDataFrame(list(enumerate(urls)), "n long, url string")
    rows = judge_urls(df, spark.createDataFrame(rules, RULES), keep=["n"]).collect()
    assert len(rows) == len(urls)
    return {r["n"]: tuple(r)[1:] for r in rows}


def test_longest_rule_wins_among_random_ones(spark):
    draw = random.Random(3)
    name = lambda: ".".join(draw.choices(["a", "b", "ab", "é"], k=draw.randint(1, 4)))
    path = lambda: "".join(draw.choices(["/", "/a", "/ab", "/é", "b"], k=draw.randint(0, 3)))
    rules = [(name(), path() and "/" + path(), draw.choice(["allow", "block"])) for _ in range(60)]
    urls = [f"http://{name()}{draw.choice(['', '/' + path()])}{draw.choice(['', '?q=/a', '#x', '?a://b.a/'])}" for _ in range(600)]
    assert judged(spark, urls, rules) == {i: decide(u, rules) for i, u in enumerate(urls)}


def test_odd_urls_and_rules(spark):
    rules = [("net", "/", "block"), ("net", "/", "allow"), ("", "/", "block"), (None, None, "block"), ("x.org", None, "block"), ("a.org", "/", None)]
    urls = [None, "", "net/", "http://", "http://NET", "http://NET/", "http://a.net/b", "http://planet/", "//net/", "http://x.org?net/"]
    urls += ["http://y.x.org", "http://x.org.", "http://a.org/", "http://É.Net/É?" + "x" * 100_000, "http://" + "a." * 20_000 + "net/"]
    urls += ["http://a.net/b"] * 50
    found = judged(spark, urls, rules)
    assert found == {i: decide(u, rules) for i, u in enumerate(urls)}


def test_no_rules_no_rows_and_clashing_columns(spark):
    assert judged(spark, ["http://a.net/"], []) == {0: ("a.net", "/", None, "allow")}
    assert judged(spark, [], [("net", "/", "block")]) == {}
    df = spark.createDataFrame([("http://a.net/", 1, 2, 3)], "url string, rule long, _host long, key long")
    found = judge_urls(df, spark.createDataFrame([("net", "/", "block")], RULES))
    assert found.columns == ["url", "_host", "key", "host", "path", "rule", "verdict"]
    assert tuple(found.first()) == ("http://a.net/", 2, 3, "a.net", "/", "net/", "block")
