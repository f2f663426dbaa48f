from vitrine.llm.url_templates import Rule, judge

RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/fr/", "allow")]


def test_parts_and_rules(spark):
    cases = {
        "http://A.Example.org/es/1?x=/2": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://x.com#a/fr/": ("x.com", "", None, "allow"),
        "a://b://c": ("b:", "//c", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "https://É.com/fr/\nx": ("É.com", "/fr/\nx", "com/fr/", "allow"),
    }
    rows = [(k, u, "x") for k, u in enumerate(cases)] + [(0, next(iter(cases)), "x")]
    got = judge(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES, "page_id", "url").collect()
    assert len(got) == len(rows)
    expected = list(cases.values())
    assert all((r.host, r.path, r.rule, r.verdict) == expected[r.page_id] for r in got)


def test_templates_of_bad_branches_are_rejected(spark):
    rows = [(f"http://shop.example/{kind}/{k}/view", kind == "casino" if k % 2 else None) for kind in ("casino", "news", "blog") for k in range(60)]
    rows += [("http://shop.example/casino/new/deep/er/path", None), ("http://other.example/casino/1", None)]
    urls = spark.createDataFrame([(k, u, b) for k, (u, b) in enumerate(rows)], "page_id long, url string, bad boolean")
    got = {r.page_id: r for r in judge(urls, [], "page_id", "url", "bad").collect()}
    for k, (url, _) in enumerate(rows):
        bad = url.startswith("http://shop.example/casino")
        assert got[k].verdict == ("block" if bad else "allow")
    assert got[0].template == "/casino/*/*" and got[61].template == "/*/*/*"
    assert judge(urls.limit(0), [], "page_id", "url", "bad").count() == 0


def test_small_and_deep_branches_keep_their_template(spark):
    rows = [("wide.net", f"/s{k}/{i}", k < 40 if i else None) for k in range(80) for i in range(20)]
    rows += [("deep.net", f"/a/b/c/d/e/{'bad' if i % 2 else 'fine'}/{i}", bool(i % 2) if i > 1 else None) for i in range(60)]
    urls = spark.createDataFrame([(k, f"http://{h}{p}", b) for k, (h, p, b) in enumerate(rows)], "id long, url string, label boolean")
    got = {r.id: r for r in judge(urls, [], "id", "url", "label").collect()}
    for k, (host, path, _) in enumerate(rows):
        bad = "/bad/" in path if host == "deep.net" else int(path.split("/")[1][1:]) < 40
        assert got[k].verdict == ("block" if bad else "allow"), (path, got[k])
