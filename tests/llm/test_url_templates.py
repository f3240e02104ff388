from registrar.llm.url_templates import RULES, Rule, judge_urls, page_verdicts


def judged(spark, urls, **more):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in judge_urls(rows, **more).collect()}


def test_rules_hosts_and_paths(spark):
    got = judged(spark, [
        "http://A.Example.com/en/1?x=/es/", "https://www.EXAMPLE.com/en/#a", "x://b.net/es/3", "http://net/es/", "no scheme/x",
        None, "http://example.com", "http://notexample.com/en/", "http://u@h.com:80/a", "http://a.org/EN/x://y/?q", "http://b.NET/ES/"])
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("b.net", "/es/3", "net/es/", "block"), ("net", "/es/", "net/es/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("example.com", "", None, "allow"), ("notexample.com", "/en/", "com/", "allow"),
        ("u@h.com:80", "/a", None, "allow"), ("a.org", "/EN/x://y/", None, "allow"), ("b.net", "/ES/", None, "allow")]


def test_templates_are_learned_from_labelled_pages(spark):
    # Slugs become a wildcard, and all labelled pages among them are bad.
    rules = [Rule("s.net", "/a/buy", "block")]
    urls = [f"http://s.net/a/{slug}{i}" for i in range(20) for slug in ("buy", "get")] + ["http://o.org/a/get1"]
    got = judged(spark, urls, rules=rules)
    assert {r.template for r in got.values() if r.host == "s.net"} == {"/a/*"}
    assert all(r.verdict == "block" for r in got.values() if r.host == "s.net") and got[40].verdict == "allow"


def test_sections_keep_their_names_beside_many_others(spark):
    rules = [r for r in RULES if r.host == "net"]
    urls = [f"http://s.net/{part}/{i}" for i in range(20) for part in ("es", "fr", "news", f"t{i}")]
    got = judged(spark, urls, rules=rules)
    assert {r.template for r in got.values()} == {"/es/*", "/fr/*", "/news/*", "/*/*"}
    assert {r.path.split("/")[1] for r in got.values() if r.verdict == "block"} == {"es", "fr"}


def test_deep_branches_are_told_apart(spark):
    rules = [Rule("s.net", "/a/b/c/d/e/bad/x", "block")]
    urls = [f"http://s.net/a/b/c/d/e/{part}/{page}{i}" for i in range(10) for part in ("bad", "good") for page in "xy"]
    got = judged(spark, urls, rules=rules)
    assert {(r.template, r.verdict) for r in got.values()} == {("/a/b/c/d/e/bad/*", "block"), ("/a/b/c/d/e/good/*", "allow")}


def test_small_blocked_section_leaves_its_siblings_alone(spark):
    urls = [f"http://s.org/part{part}/{page}{part}" for part in range(10) for page in "abcde"]
    for rules in ([Rule("s.org", "/part3/", "block")], [Rule("s.org", "/", "allow"), Rule("s.org", "/part3/", "block")]):
        got = judged(spark, urls, rules=rules)
        assert {r.path.split("/")[1] for r in got.values() if r.verdict == "block"} == {"part3"}


def test_branches_are_compared_with_all_they_have_gathered(spark):
    # Section k has k tenths of good pages; a page without a label ends each.
    rules = [Rule("s.org", f"/k{k}/{'good' if i < 2 * k else 'bad'}{i}-", "allow" if i < 2 * k else "block")
             for k in range(11) for i in range(20)]
    urls = [f"http://s.org/k{k}/{'good' if i < 2 * k else 'bad'}{i}-" for k in range(11) for i in range(20)]
    got = judged(spark, urls + [f"http://s.org/k{k}/new" for k in range(11)], rules=rules)
    new = {r.path.split("/")[1]: r.verdict for r in got.values() if r.path.endswith("/new")}
    assert [new[f"k{k}"] for k in (0, 1, 2)] == ["block"] * 3 and [new[f"k{k}"] for k in (7, 8, 9, 10)] == ["allow"] * 4


def test_templates_without_labels_join_others_of_their_shape(spark):
    rules = [Rule("s.org", f"/part{part}/", "block") for part in range(6)]
    urls = [f"http://{host}/part{part}/{i}" for host in ("s.org", "t.org") for part in range(7) for i in range(5)]
    got = judged(spark, urls + ["http://s.org/about"], rules=rules)
    assert {(r.host, r.path == "/about") for r in got.values() if r.verdict == "allow"} == {("s.org", True), ("t.org", False)}


def test_repeated_rows_long_urls_and_clashing_names(spark):
    urls = ["http://s.org/a"] * 50 + ["http://s.org/" + "x/" * 30, "http://s.org/" + "y" * 100_000, None, "http://s.org"]
    rows = spark.createDataFrame(
        [(k % 52, url, "h", "v", 1, "t") for k, url in enumerate(urls)],
        "page_id long, url string, host string, verdict string, good int, template string")
    got = judge_urls(rows).collect()
    assert len(got) == len(urls) and {r.verdict for r in got} == {"allow"}
    assert sorted(r.page_id for r in got) == sorted(k % 52 for k in range(len(urls)))


def test_all_pages_and_empty_tables(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet")
    assert page_verdicts(spark, f"{data_root}/odd").count() == pages.count()
    assert judge_urls(pages.limit(0)).count() == 0
