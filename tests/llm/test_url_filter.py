"""Test URL filtering. All URLs in this module are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import has_no_python_udfs, with_clashing_columns
from tests.support import normalize_rows, collect_sorted_rows
from watchstats.llm import jobs
from watchstats.llm.url_filter import UrlRule, UrlModel, filter_urls, train_url_model

# Each case is (URL, host, path, matching rule, rule verdict).
CASES = [
    (
        "http://Shop.EXAMPLE.net/en/A?x=/b",
        "shop.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?to=/en/", "example.net", "", None, None),
    ("http://planet/", "planet", "/", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("://a.example.com/de/#/x", "a.example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("x://ÉX.org/fr/y://z\n", "Éx.org", "/fr/y://z\n", "org/fr/", "allow"),
    ("http://a.org/" + "long/" * 40_000, "a.org", "/" + "long/" * 40_000, None, None),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


@pytest.mark.concurrent
@pytest.mark.parametrize(("bias", "fallback"), [(-1, "allow"), (1, "block")])
def test_applies_longest_matching_rule_with_model_fallback(spark, bias, fallback):
    pages = with_clashing_columns(
        spark.createDataFrame([c[:1] for c in CASES * 2], "url string")
    )
    result_df = filter_urls(pages, UrlModel([0.0], bias), jobs.URL_RULES)
    expected = [(*case[:4], case[4] or fallback, "mine") for case in CASES * 2]
    assert collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict", "doc"
    ) == normalize_rows(expected)


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    pages = spark.createDataFrame([("http://ab.org/en/",)], "url string")
    rules = [UrlRule("block", "ab.org"), UrlRule("allow", "org", "/en/")]
    for ordered_rules in (rules, rules[::-1]):
        assert (
            filter_urls(pages, UrlModel([0.0], 0), ordered_rules).first().verdict
            == ordered_rules[0].verdict
        )


def test_scores_match_reference_ngram_features_and_minimize_logistic_loss(spark):
    rng = random.Random(2)
    num_features = 512
    ridge = 0.05
    sites = [
        ["".join(rng.choices("abcÉ", k=rng.randint(0, 6))) for _ in "hp"]
        for _ in range(80)
    ]
    rows = [
        (n, f"x://{host}/{path}", "ab" in host) for n, (host, path) in enumerate(sites)
    ]
    ngrams = [
        (n, part, padded[start : start + length])
        for n, (host, path) in enumerate(sites)
        for part, padded in (
            ("host", f"^{host.lower()}$"),
            ("path", f"^/{path.lower()}$"),
        )
        for length in (3, 4, 5)
        for start in range(len(padded) - length + 1)
    ]
    features = np.zeros((80, num_features))
    ngrams_df = spark.createDataFrame(ngrams, ["n", "part", "gram"])
    for n, feature_index in ngrams_df.selectExpr(
        "n", f"pmod(hash(hash(part, gram)), {num_features})"
    ).collect():
        features[n, feature_index] = 1
    train_df = spark.createDataFrame(rows, "n int, url string, blocked boolean")
    model = train_url_model(train_df, slots=num_features, ridge=ridge)
    probabilities = 1 / (1 + np.exp(-features @ model.weights - model.bias))
    scores = [
        score
        for _, score in collect_sorted_rows(
            filter_urls(train_df, model), "n", "block_score"
        )
    ]
    assert scores == pytest.approx(probabilities)
    blocked = np.array([row[2] for row in rows])
    gradient = (probabilities - blocked) @ features / 80 + ridge * np.array(
        model.weights
    )
    assert np.linalg.norm(gradient) < 0.05 * np.linalg.norm(
        (0.5 - blocked) @ features / 80
    )


def test_model_generalizes_from_hosts_and_paths_to_unseen_sites(spark):
    rng = random.Random(1)

    def generate_example():
        name, page = (
            "".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(2)
        )
        return rng.choice(
            [
                (f"https://{name}jackpot.example.com/{page}", True),
                (f"https://{name}.example.com/warez/{page}", True),
                (f"https://{name}.example.com/news/jackpot-{page}", False),
                (f"https://{name}.example.com/{page}", False),
            ]
        )

    train_df, test_df = (
        spark.createDataFrame(
            [generate_example() for _ in range(300)], "url string, blocked boolean"
        )
        for _ in range(2)
    )
    result_df = filter_urls(test_df, train_url_model(train_df))
    assert result_df.filter("blocked != (verdict = 'block')").count() <= 3


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("labels", "verdict"),
    [
        ([], "allow"),
        ([("a://b", False), (None, True)], "allow"),
        ([("a://b", True)] * 2, "block"),
    ],
)
def test_training_without_both_classes(spark, labels, verdict):
    train_df = spark.createDataFrame(
        [*labels, ("a://c", None)], "url string, blocked boolean"
    )
    model = train_url_model(train_df)
    assert set(collect_sorted_rows(filter_urls(train_df, model), "verdict")) == {
        (verdict,)
    }
    assert filter_urls(train_df.limit(0), model).isEmpty()


def test_job_blocks_spam_hosts_with_no_matching_rule(spark, tmp_path):
    hosts = [
        f"{kind}{number}.example.com"
        for number in range(20)
        for kind in ("casino", "news")
    ]
    labels = {
        "url": [f"http://{host}/" for host in hosts],
        "blocked": [True, False] * 20,
    }
    expected = {
        "http://grand-casino.example.org/": (None, "block"),
        "http://grand-casino.example.org/fr/": ("org/fr/", "allow"),
        "http://daily-news.example.org/": (None, "allow"),
        "http://daily-news.example.net/": ("net/", "block"),
    }
    pages = {"page_id": [1, 2, 3, 4], "url": list(expected)}
    pq.write_table(pa.table(labels), tmp_path / "url_labels.parquet")
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    result_df = jobs.url_verdicts(spark, str(tmp_path))
    verdicts = [
        row[1:] for row in collect_sorted_rows(result_df, "page_id", "rule", "verdict")
    ]
    assert verdicts == list(expected.values()) and has_no_python_udfs(result_df)
