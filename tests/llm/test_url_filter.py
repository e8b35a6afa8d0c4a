from traitcast.llm.url_filter import judge_urls

MADE_UP = [
    ("http://a.Example.NET/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/EN/1?x=/y", "example.net", "/EN/1", "net/", "block"),
    ("http://x.org/fr/2#z", "x.org", "/fr/2", "org/fr/", "allow"),
    ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
    ("ftp://www.example.com/de/3", "www.example.com", "/de/3", "example.com/de/", "block"),
    ("http://x.net", "x.net", "", None, "allow"),
    ("http://x.net?q=/", "x.net", "", None, "allow"),
    ("/relative/path", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("redirect?u=http://b.net/\nq", "b.net", "/\nq", "net/", "block"),
]


def test_rules_hosts_and_paths(spark):
    pages = spark.createDataFrame([(k, u, "x", k) for k, (u, *_) in enumerate(MADE_UP)] + [(0, MADE_UP[0][0], None, 0)],
                                  "page_id long, url string, host string, template long")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(MADE_UP) + 1
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got == {k: want for k, (_, *want) in enumerate(map(tuple, MADE_UP)) for want in [tuple(want)]}
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules=()).collect()} == {"allow"}


def test_templates_carry_labels_to_their_siblings(spark):
    # made-up site: rules name some of the numbered shop pages; the others follow the template
    urls = [f"http://s.com/shop/{'x' if k % 2 else 'y'}{k}/item" for k in range(80)] + [f"http://s.com/news/{k}" for k in range(60)]
    rules = [(f"s.com/shop/y{k}/", "block") for k in range(0, 80, 2)] + [(f"s.com/news/{k}", "allow") for k in range(10, 20)]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert all((r.verdict == "block") == r.path.startswith("/shop/") for r in got)
