from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwright.llm.queries import url_verdicts
from cardwright.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.corpora import assert_matches_sql, with_conflicting_columns, write_corpus

# All URLs in this file are synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/1",
        "://",
        "http://example.org",
        "http://org/",
        "http://notorg/",
        "x://com/de/",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/1",
        "http://example.org/ES/1",
        "http://badexample.org/es/",
        "http://İ.com/fr/",
    ),
    *(
        "http://example.org?x=/es/",
        "http://example.org/en/12#/es/",
        "http://a.com/de",
        "http://a.org:80/es/",
    ),
    *(
        "http://a.net/?to=http://b.com/de/",
        "http://a.org\n/es/",
        "http://a.com/fr/\nx",
        "http://a.net" + "/ab1" * 5000,
    ),
]


def run_url_filter(spark, labeled_urls, rules=()):
    rows = [
        (page_id, url, is_spam) for page_id, (url, is_spam) in enumerate(labeled_urls)
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, spam boolean")
    )
    return {
        row.host + row.path: row
        for row in classify_urls(pages_df, rules, F.col("spam")).collect()
    }


def test_sample_hosts_paths_and_rules_match_sql(spark, sample):
    assert_matches_sql(spark, url_verdicts, "url_rule_matches", sample)


def test_edge_case_and_duplicate_urls_match_sql(spark, tmp_path):
    pages = pa.table(
        {
            "page_id": [None, *range(1, len(EDGE_CASE_URLS))] * 2,
            "url": EDGE_CASE_URLS * 2,
        }
    )
    assert_matches_sql(
        spark, url_verdicts, "url_rule_matches", write_corpus(tmp_path, pages=pages)
    )


def test_classifies_unlabeled_urls_by_template(spark):
    labeled_urls = [
        *((f"http://shop.test/tag/{letter}x", True) for letter in "abcdefghijklmnop"),
        *((f"http://shop.test/article/{number}.html", False) for number in range(16)),
        *(
            (f"http://wiki.test/{lang}/talk/{number}", True)
            for lang in ("en", "fr", "de")
            for number in range(3)
        ),
        *(
            (f"http://wiki.test/{lang}/page/{number}", False)
            for lang in ("en", "fr", "de")
            for number in range(3)
        ),
        ("http://thin.test/tag/a", True),
    ]
    expected = {
        "shop.test/tag/unseen": ("/tag/*", BLOCK),
        "shop.test/article/777.html": ("/article/{n}.html", ALLOW),
        "wiki.test/it/talk/9": ("/*/talk/{n}", BLOCK),
        "wiki.test/it/page/9": ("/*/page/{n}", ALLOW),
        "thin.test/tag/b": ("/*/*", ALLOW),
        **{
            f"other.test/tag/0123456789abcdef{digit}": ("/tag/{id}", ALLOW)
            for digit in "abcde"
        },
    }
    result = run_url_filter(
        spark, [*labeled_urls, *((f"http://{url}", None) for url in expected)]
    )
    assert {
        url: (result[url].template, result[url].verdict) for url in expected
    } == expected

    host_spam_rate = (16 + 2 * 0.25) / 34
    assert result["shop.test/tag/unseen"].purity == pytest.approx(
        (16 + 2 * (16 + 2 * host_spam_rate) / 18) / 18
    )


def test_rules_override_templates_and_block_takes_precedence_on_ties(spark):
    rules = [
        UrlRule(ALLOW, "a.test", "/7"),
        UrlRule(ALLOW, "b.test", "/"),
        UrlRule(BLOCK, "b.test", "/"),
    ]
    result = run_url_filter(
        spark,
        [
            *((f"http://a.test/{n}", True) for n in range(20)),
            ("http://b.test/x", False),
        ],
        rules,
    )
    verdicts = [
        (result[url].rule, result[url].verdict)
        for url in ("a.test/7", "a.test/8", "b.test/x")
    ]
    assert verdicts == [("a.test/7", ALLOW), (None, BLOCK), ("b.test/", BLOCK)]
