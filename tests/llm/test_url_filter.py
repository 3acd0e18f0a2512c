from fieldscope.llm.url_filter import UrlRule, judge_urls, lexical_features, split_url

RULES = (UrlRule("allow", "com"), UrlRule("block", "shop.com", "/en/"), UrlRule("allow", "www.shop.com", "/en/"),
         UrlRule("block", "net", "/es/"))
SCHEMA = "page_id long, url string, host string, prediction string"


def pages(spark, urls):
    return spark.createDataFrame([(k, url, "clash", "clash") for k, url in enumerate(urls)], SCHEMA)


def test_longest_rule_wins(spark):
    urls = ["http://a.com/x", "https://Shop.COM/en/1", "http://www.shop.com/en/1", "http://b.www.shop.com/en/",
            "http://shop.com/enx", "http://x.net/es/?a=1", "http://xnet/es/", "http://com", "a.com/x", None, "",
            "http://q.com#/en", "x://y://shop.com/en/"]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in judge_urls(pages(spark, urls), RULES).collect()}
    assert [got[k] for k in range(len(urls))] == [
        ("a.com", "/x", "com/"), ("shop.com", "/en/1", "shop.com/en/"), ("www.shop.com", "/en/1", "www.shop.com/en/"),
        ("b.www.shop.com", "/en/", "www.shop.com/en/"), ("shop.com", "/enx", "com/"), ("x.net", "/es/", "net/es/"),
        ("xnet", "/es/", None), ("com", "", None), ("", "", None), ("", "", None), ("", "", None), ("q.com", "", None),
        ("y:", "//shop.com/en/", None)]


def test_trees_learn_from_labelled_urls(spark):
    # Made-up labels: long hosts with many digits are blocked.
    good = [f"http://site.org/page/{k}" for k in range(150)]
    bad = [f"http://win-{k}-{k * 7919}-4242.example.org/a/b?x={k}&y=1&z=2" for k in range(150)]
    labelled = spark.createDataFrame([(u, "allow") for u in good[::2]] + [(u, "block") for u in bad[::2]],
                                     "url string, label string")
    urls = [*good[1::2], *bad[1::2]]
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages(spark, urls), (), labelled).collect()}
    right = sum((got[k] == "block") == (url in bad) for k, url in enumerate(urls))
    assert right >= 0.95 * len(urls)


def test_without_two_kinds_of_labels_the_verdict_is_constant(spark):
    urls = ["http://a.org/", None]
    assert {r["verdict"] for r in judge_urls(pages(spark, urls), ()).collect()} == {"allow"}
    only_block = judge_urls(pages(spark, [*urls, "http://b.net/es/"]), RULES).collect()
    assert {r["verdict"] for r in only_block} == {"block"}
    assert judge_urls(pages(spark, urls).where("false"), RULES).count() == 0


def test_entropy_and_counts(spark):
    page = spark.createDataFrame([("http://aabb.cc/x/y?p=1&q=2#z?t",)], "url string")
    row = lexical_features(split_url(page)).first()
    assert (row["host_depth"], row["path_depth"], row["n_parameters"]) == (1, 2, 2)
    text = "http://aabb.cc/x/y?p=1&q=2#z?t"
    from math import log2
    assert abs(row["entropy"] + sum(text.count(c) / len(text) * log2(text.count(c) / len(text)) for c in set(text))) < 1e-9
