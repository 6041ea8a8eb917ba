"""URL parts, listed rules and rules mined from what those cover."""

import random
from itertools import combinations, product

from peerlens.llm import urls
from peerlens.llm.queries import URL_RULES


def test_listed_rules(spark):
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://example.net/en/1?q=1#z": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://m.example.net/en": ("m.example.net", "/en", "net/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "x://a.example.com/de/": ("a.example.com", "/de/", "example.com/de/", "block"),
        "http://b.org/fr/a://c.net/": ("b.org", "/fr/a://c.net/", "org/fr/", "allow"),
        "http://net?x=/": ("net", "", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(url, "clash") for url in cases] + [(None, "clash"), ("http://net", "clash")]
    judged = urls.judge_urls(spark.createDataFrame(rows, "url string, host string"), URL_RULES).collect()
    assert len(judged) == len(rows)
    for row in judged:
        assert (row.host, row.path, row.rule) == cases[row.url][:3]
        if row.rule:
            assert row.verdict == cases[row.url][3]
    assert urls.judge_urls(spark.createDataFrame([], "url string"), URL_RULES).count() == 0


def test_token_combinations_decide_where_no_rule_fits(spark):
    pages = [f"http://shop{i}.bad.xx/win/casino?bet={i}" for i in range(30)]
    pages += [f"http://news{i}.good.xx/read/{i}" for i in range(30)] + [f"http://news{i}.good.xx/casino/{i}" for i in range(30)]
    new = ["http://other.yy/win/casino/now?bet=1", "http://other.yy/casino", "http://other.yy/win"]
    rules = [("block", "bad.xx", "/"), ("allow", "good.xx", "/")]
    judged = urls.judge_urls(spark.createDataFrame([(u,) for u in pages + new], "url string"), rules)
    found = {r.url: r.verdict for r in judged.collect()}
    assert [found[u] for u in new] == ["block", "allow", "block"]
    assert all(found[u] == ("block" if "bad.xx" in u else "allow") for u in pages)


def test_a_rare_host_is_judged_by_its_own_urls_in_a_large_table(spark):
    pages = [f"http://rare.bad.xx/{i}/a{i}" for i in range(6)] + [f"http://n{i}.good.xx/b{i}" for i in range(1500)]
    pages += ["http://rare.yy/z"]
    rules = [("block", "bad.xx", "/"), ("allow", "good.xx", "/")]
    judged = urls.judge_urls(spark.createDataFrame([(u,) for u in pages], "url string"), rules)
    assert judged.where("url = 'http://rare.yy/z'").first().verdict == "block"


def test_deep_paths_that_urls_have_in_common(spark):
    deep = "/".join(f"s{chr(97 + k % 26)}{'x' * (k // 26)}" for k in range(30))
    pages = [f"http://a{i}.bad.xx/{deep}/{chr(97 + i)}q" for i in range(6)] + ["http://b.good.xx/other"] * 6 + ["http://c.yy/z/sd", "http://c.yy/z"]
    judged = urls.judge_urls(spark.createDataFrame([(u,) for u in pages], "url string"), [("block", "bad.xx", "/"), ("allow", "good.xx", "/")])
    found = {r.url: r.verdict for r in judged.collect()}
    assert found["http://c.yy/z/sd"] == "block" and found["http://c.yy/z"] == "allow"


def test_mined_rules_are_all_shortest_combinations(spark):
    rng = random.Random(6)
    rows = []
    for k in range(60):
        tokens = [t for t in "abcdefg" if rng.random() < 0.5]
        tokens += ["h", "i"] if "a" in tokens else []
        rows.append((f"u{k}", tokens, "block" if {"a", "b"} <= {*tokens} or "g" in tokens and rng.random() < 0.95 else "allow"))
    good = {}
    for size in range(1, 8):
        for combination in combinations("abcdefghi", size):
            says = [verdict for _, tokens, verdict in rows if {*combination} <= {*tokens}]
            for verdict in ("allow", "block"):
                n = says.count(verdict)
                shorter = any((less, verdict) in good for less in combinations(combination, size - 1))
                if n >= 5 and n >= 0.9 * len(says):
                    good[combination, verdict] = shorter
    expected = {key for key, shorter in good.items() if not shorter}
    mined = urls.mine_rules(spark.createDataFrame(rows, "url string, tokens array<string>, verdict string")).collect()
    assert {(tuple(sorted(c)), r.verdict) for r in mined for c in product(*r.needs)} == expected
