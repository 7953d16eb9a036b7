"""Tests for quality metrics against a brute-force reference, and for host filtering on hand-computed cases."""

from collections import defaultdict

import numpy as np
import pytest

from areashift.llm import host_rules, queries
from areashift.llm.domains import registrable_domain
from areashift.llm.host_rules import (
    BetaPrior,
    apply_document_rules,
    fit_prior,
    score_hosts,
    apply_host_rules,
)
from tests.expected import assert_same_rows
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.made_up import make_unique_text


def test_quality_metrics_match_brute_force(spark, corpus):
    metrics = [(row[0], *compute_quality_metrics(row[1])) for row in corpus.rows]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in metrics]
    actual = queries.host_quality(spark, corpus.folder).collect()
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(
        row.kept == (not row.base_failed and not row.host_rejected) for row in actual
    )


@pytest.mark.parametrize("few", [10, 1000], ids=["salted", "broadcast"])
def test_rejects_all_pages_of_spam_host_but_keeps_small_host(table, monkeypatch, few):
    monkeypatch.setattr(host_rules, "MAX_BROADCAST_ROWS", few)
    spam_text = " ".join(f"{word}###" for word in make_unique_text(0, 60).split())
    page_counts = {f"https://site{i}.example/": (20 - i % 6, i % 6) for i in range(60)}
    page_counts |= {
        "http://WWW.Spam.example:8080/a?b": (1, 14),
        "spam.example": (1, 14),
    }
    page_counts |= {"small.example": (1, 2), None: (1, 9)}
    docs = [
        (url, text)
        for url, (clean, bad) in page_counts.items()
        for text in [make_unique_text(1, 60)] * clean + [spam_text] * bad
    ]
    actual = apply_host_rules(
        apply_document_rules(table(docs, "url string, text string")), "url"
    ).collect()
    assert {row.host for row in actual if not row.kept} == {"spam.example"}
    assert sum(row.host_rejected for row in actual) == 30
    rates = {row.host: row.host_rate for row in actual}
    assert (
        0
        < rates["site0.example"]
        < rates["small.example"]
        < 0.5
        < rates["spam.example"]
        < 28 / 30
    )
    assert rates[None] is None


def test_fit_prior_recovers_beta_parameters(table):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    prior = fit_prior(table(host_stats, "documents long, failures long"))
    assert (prior.failures, prior.passes) == pytest.approx((2, 8), rel=0.1)
    assert fit_prior(table([(5, 5)], "documents long, failures long")) == BetaPrior(
        1, 1
    )


def test_registrable_domain_is_public_suffix_plus_one_label(table):
    # These are dummy credentials.
    cases = {
        " HTTPS://user:pass@A.b.Shop.example.:8080/x.y": "shop.example",
        "www.example.co.uk": "example.co.uk",
        "news.go.example": "go.example",
        "docs.someone.github.io": "someone.github.io",
        "http://192.0.2.1/a": "192.0.2.1",
        "http://[::ffff:192.0.2.1]:80": "[::ffff:192.0.2.1]",
        "src7": "src7",
        "": None,
        None: None,
    }
    assert (
        dict(
            table(zip(cases), "url string")
            .select("url", registrable_domain("url"))
            .collect()
        )
        == cases
    )


def test_rejects_spam_subdomains_as_one_host_and_keeps_small_clean_sites(table):
    docs = [(f"https://site{i}.example/", make_unique_text(1, 60)) for i in range(60)]
    docs += [
        (f"https://s{i}.farm.example/", "buy" if i else make_unique_text(2, 60))
        for i in range(200)
    ]
    result_df = apply_host_rules(
        apply_document_rules(table(docs, "url string, text string")), "url"
    )
    assert_same_rows(
        result_df.filter("NOT kept").groupBy("host").count(), [("farm.example", 200)]
    )


@pytest.mark.parametrize(
    "shape", [(2, 4), (8, 2)], ids=["mostly good hosts", "mostly bad hosts"]
)
def test_host_scores_match_maximum_likelihood_grid_search(table, shape):
    rng = np.random.default_rng(1)
    rates = rng.beta(*shape, 150)
    pages = [
        (f"h{n}", bool(rng.random() < rate))
        for n, rate in enumerate(rates)
        for _ in range(1 + n % 15)
    ]
    a, b = np.meshgrid(*[np.geomspace(0.5, 40, 300)] * 2)
    log_likelihood = 0
    counts_by_host = defaultdict(lambda: [0, 0])
    for host, failed in pages:
        log_likelihood += np.log(
            ((a if failed else b) + counts_by_host[host][failed])
            / (a + b + sum(counts_by_host[host]))
        )
        counts_by_host[host][failed] += 1
    a = a.flat[log_likelihood.argmax()]
    b = b.flat[log_likelihood.argmax()]
    for row in score_hosts(table(pages, "host string, rule_failed boolean")).collect():
        passes, failures = counts_by_host[row.host]
        rate = (a + failures) / (a + b + passes + failures)
        assert row.host_rate == pytest.approx(rate, abs=0.01)
        assert (
            row.host_rejected == (rate > 0.5 and failures > 0) or abs(rate - 0.5) < 0.01
        )


def test_preserves_extra_columns(clashing, assert_passed_through):
    assert_passed_through(
        apply_host_rules(apply_document_rules(clashing)), "n_words", "host", "kept"
    )
