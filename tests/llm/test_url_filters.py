"""Test URL filtering by explicit rules, with learned templates as fallback. All URLs are fake."""

import pytest

from songlab.llm import queries
from songlab.llm.url_filters import TemplateTreeConfig, classify_urls
from tests.checks import LARGE_DATA_SETTINGS, assert_same_rows, settings
from tests.llm import corpora

URL_CASES = {
    "http://Example.COM/en/a?x=/": ("example.com", "/en/a", "example.com/en/", "block"),
    "https://m.example.com/en/#top": (
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "x://a.www.example.com/en/1": (
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://net/es/\nx://y": ("net", "/es/\nx://y", "net/es/", "block"),
    "http://É.net/fr/"
    + "a/" * 9_000: ("É.net", "/fr/" + "a/" * 9_000, "net/fr/", "block"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    **dict.fromkeys(["example.com/en/", "", "://", None], ("", "", None, "allow")),
}


def test_applies_longest_matching_rule_and_falls_back_to_weak_labels(spark, tmp_path):
    pages = [
        (url, "<p>Plain &amp; good.</p><script>a|b|c</script>") for url in URL_CASES
    ]
    expected = list(URL_CASES.values())
    for host, html in {"free-casino.org": None, "junk.org": "<p>a | b | c</p>"}.items():
        pages += [(f"http://{host}/{n}", html) for n in range(12)]
        expected += [(host, f"/{n}", None, "block") for n in range(12)]
    data_dir = corpora.write(
        tmp_path, pages=[(n, *page) for n, page in enumerate(pages)]
    )
    verdicts = queries.url_verdicts(spark, data_dir).drop("template", "purity")
    assert_same_rows(verdicts, [(n, *row) for n, row in enumerate(expected)])


@pytest.mark.parametrize("tuning", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_templates_generalise_merge_and_require_min_support(spark, tuning):
    labelled = [
        *[(f"a.org/news/story-{n}", n == 0) for n in range(60)],
        *[
            (f"a.org/{segment}/{n}", n > 0)
            for segment in ("tag", "search")
            for n in range(30)
        ],
        *[(f"b.org/tag/{n}", False) for n in range(20)],
        ("b.org/once/1", True),
    ]
    unlabelled = {
        "a.org/tag/987": ("/{search,...}/{n}", "block"),
        "a.org/news/story-987": ("/news/story-{n}", "allow"),
        "a.org/other/3f2a9c0d77b1e4": ("/*/{id}", "allow"),
        "b.org/tag/987": ("/tag/{n}", "allow"),
        "b.org/once/2": ("/once/{n}", "allow"),
        "c.org/a/b/c/7": ("/a/b/c/{n}", "allow"),
    }
    rows = [(None, f"http://{url}", is_bad) for url, is_bad in labelled]
    rows += [(n, f"http://{url}", None) for n, url in enumerate(unlabelled)] * 2
    pages = corpora.table(spark, rows, "page_id long, url string, bad boolean")
    with settings(spark, tuning):
        verdicts = classify_urls(
            corpora.with_conflicting_columns(pages), tree=TemplateTreeConfig(depth=2)
        ).toArrow()
    assert verdicts.num_rows == len(rows)
    expected = [(n, *verdict) for n, verdict in enumerate(unlabelled.values())] * 2
    assert_same_rows(
        verdicts.select(["page_id", "template", "verdict"]).drop_null(), expected
    )
