import random
from urllib.parse import quote

from llm_rows import rows_of

from tidemark.llm import url_filter as uf


def test_rules_and_parts(spark):
    urls = ["http://Example.COM/en/1", "https://m.example.com/en/", "https://www.example.com/en/x?y", "https://www.example.com/de/",
            "http://shop.net/fr/a", "http://shop.net/fra", "http://notexample.com/en/", "http://a.com", "http://a.com?b=/en/",
            "no scheme", None, "x://b.net/es/?u=http://example.com/en/", "", "http://example.com:8080/en/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.id: (r.host, r.path, r.rule) for r in uf.filter_urls(df, uf.CRAWL_RULES).collect()}
    assert found == {
        0: ("example.com", "/en/1", "example.com/en/"), 1: ("m.example.com", "/en/", "example.com/en/"),
        2: ("www.example.com", "/en/x", "www.example.com/en/"), 3: ("www.example.com", "/de/", "com/"),
        4: ("shop.net", "/fr/a", "net/fr/"), 5: ("shop.net", "/fra", None), 6: ("notexample.com", "/en/", "com/"),
        7: ("a.com", "", None), 8: ("a.com", "", None), 9: ("", "", None), 10: ("", "", None),
        11: ("b.net", "/es/", "net/es/"), 12: ("", "", None), 13: ("example.com:8080", "/en/", None)}


def _made_up_urls(rng, n):
    """Made-up urls: blocked ones carry long numbers and many parameters."""
    for i in range(n):
        word = "".join(rng.choices("abcdefgh", k=6))
        if i % 2:
            yield f"http://{word}-{rng.randrange(10**8)}.biz/{rng.randrange(10**9)}?a={i}&b={quote(word)}&c=1", "block"
        else:
            yield f"https://{word}.org/{word}/about", "allow"


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    make = lambda n: spark.createDataFrame(list(_made_up_urls(rng, n)), "url string, verdict string").withColumns(
        {"host": uf.url_host(uf.F.col("url")), "path": uf.url_path(uf.F.col("url"))})
    judged = uf.UrlClassifier(make(400)).judge(make(200)).collect()
    assert sum(r.judged == r.verdict for r in judged) >= 190


def test_repeated_urls_do_not_crowd_out_others(spark):
    urls = spark.createDataFrame(list(_made_up_urls(random.Random(5), 100)), "url string, verdict string").withColumns(
        {"host": uf.url_host(uf.F.col("url")), "path": uf.url_path(uf.F.col("url"))})
    repeated = urls.crossJoin(spark.range(60)).drop("id")
    judged = uf.UrlClassifier(repeated, sample_rows=60).judge(urls).collect()
    assert sum(r.judged == r.verdict for r in judged) >= 95


def test_pages(spark, tables):
    rows = uf.page_verdicts(spark, tables).collect()
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    assert len(rows) == pages.count() and {r.verdict for r in rows} == {"allow", "block"}
    assert rows_of(uf.filter_urls(pages.limit(0), uf.CRAWL_RULES)) == []
