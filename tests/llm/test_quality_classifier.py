import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit

from airlens.llm.quality_classifier import (
    _estimate_prior_strength,
    fit_classifier,
    extract_page_text,
    score_quality,
    url_host,
    url_section,
)
from airlens.llm.queries import document_quality, page_quality
from airlens.llm.recipe import LABELS, PAGES, read_documents
from airlens.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    corrupt_text,
    generate_prose,
    with_clashing_columns,
)
from tests.support import evaluate, records, table, values


class StubLogOddsClassifier:
    """Stub classifier that casts the text to a double and returns it as the log-odds."""

    prior = 0.5

    def log_odds(self, text):
        return text.cast("double")


def assert_shrinkage_matches_reference(rows: list[dict]) -> pd.Series:
    """Check host and path posteriors against a pandas reference and return each document's leave-one-out prior."""
    scored = pd.DataFrame(rows).dropna(subset="host").fillna({"path": "none"})
    doc_scores = scored.document_score
    global_mean = np.mean([row["document_score"] for row in rows])

    def fit_strength(parent_groups: list[pd.DataFrame], child_col: str) -> float:
        excess_ss = max_excess_ss = 0
        for group in parent_groups:
            mean = group.document_score.mean()
            children = group.groupby(child_col).document_score
            sampling_ss = mean * (1 - mean) * (len(children) - 1)
            excess_ss += (
                children.size() * (children.mean() - mean) ** 2
            ).sum() - sampling_ss
            max_excess_ss += (
                mean
                * (1 - mean)
                * (len(group) - (children.size() ** 2).sum() / len(group))
                - sampling_ss
            )
        return (
            max(max_excess_ss / excess_ss - 1, 1)
            if min(excess_ss, max_excess_ss) > 0
            else 1e12
        )

    def sum_and_count_by(*keys: str) -> list[pd.Series]:
        return [
            scored.groupby(list(keys)).document_score.transform(agg)
            for agg in ("sum", "size")
        ]

    host_strength = fit_strength([scored], "host")
    path_strength = fit_strength([group for _, group in scored.groupby("host")], "path")
    (host_sum, host_n), (path_sum, path_n) = sum_and_count_by("host"), sum_and_count_by(
        "host", "path"
    )
    path_prior = (host_sum - path_sum + host_strength * global_mean) / (
        host_n - path_n + host_strength
    )
    np.testing.assert_allclose(
        scored.host_score,
        (host_sum + host_strength * global_mean) / (host_n + host_strength),
    )
    np.testing.assert_allclose(
        scored.path_score,
        (path_sum + path_strength * path_prior) / (path_n + path_strength),
    )
    return (path_sum - doc_scores + path_strength * path_prior) / (
        path_n - 1 + path_strength
    )


def test_host_path_and_document_scores_match_reference(spark):
    rng = np.random.default_rng(0)
    site_means = rng.normal(0, 3, (12, 1)) + rng.normal(0, 3, (12, 3))
    sites = zip(rng.integers(0, 12, 600), rng.integers(0, 3, 600))
    rows = [
        {
            "text": str(rng.normal(site_means[site], 3)),
            "source": str(site[0]),
            "lang": str(site[1]),
        }
        for site in sites
    ]
    actual = records(
        score_quality(
            documents(spark, rows), StubLogOddsClassifier(), col("source"), col("lang")
        )
    )
    prior = assert_shrinkage_matches_reference(actual)
    scores = np.array([row["document_score"] for row in actual])
    np.testing.assert_allclose(
        [row["score"] for row in actual],
        prior * scores / (prior * scores + (1 - prior) * (1 - scores)),
    )
    assert np.ptp([row["host_score"] for row in actual]) > 0.4


def test_rejects_gibberish_resembling_clean_text(spark, corpus_dir, corpus):
    classifier = fit_classifier(
        read_documents(spark, corpus_dir), read_table(spark, corpus_dir, LABELS)
    )
    clean = [
        row["text"]
        for row in corpus.values()
        if row["quality"] == 1 and len(row["text"] or "") > 200
    ][:200]
    docs = documents(
        spark, [corrupt_text(text, seed) for seed, text in enumerate(clean)]
    )
    assert (
        max(
            values(
                docs.select(classifier.log_odds(col("text")).alias("log_odds")),
                "log_odds",
            )
        )
        < 0
    )


def test_pages_are_scored_by_text_host_and_path(spark, corpus_dir):
    html = '<head><title>No</title></head><script>t="</p>"</script><!-- no --><p>A <b>b</b> &amp; c</p><P>D'
    assert evaluate(
        spark, extract_page_text(col("html")), "html string", [html, None]
    ) == ["A b & c\nD", None]
    rows = records(page_quality(spark, corpus_dir))
    assert (
        len(rows) == read_table(spark, corpus_dir, PAGES).count()
        and len({row["host"] for row in rows}) > 10
    )
    assert 0.6 < np.mean([row["kept"] for row in rows]) < 1
    assert_shrinkage_matches_reference(rows)


def test_borderline_document_score_reflects_site_quality_and_sample_size(spark):
    sites = {
        ("good", "a"): (40, 0),
        ("bad", "a"): (0, 40),
        ("mixed", "a"): (30, 0),
        ("mixed", "b"): (0, 30),
    }
    sites |= {
        ("sparse", "a"): (0, 1),
        ("new", "a"): (0, 0),
        ("bad", "new"): (0, 0),
        (None, "a"): (0, 1),
    }
    rows = [
        {"text": text, "source": host, "lang": path}
        for (host, path), (n_positive, n_negative) in sites.items()
        for text in ["0", *["9"] * n_positive, *["-9"] * n_negative]
    ]
    scored_df = score_quality(
        documents(spark, rows), StubLogOddsClassifier(), col("source"), col("lang")
    )
    actual = records(scored_df)
    borderline = {
        (row["host"], row["path"]): row["score"]
        for row in actual
        if row["document_score"] == 0.5
    }
    global_mean = np.mean([row["document_score"] for row in actual])
    assert borderline["new", "a"] == borderline[None, "a"] == pytest.approx(global_mean)
    assert (
        borderline["bad", "a"]
        < 0.05
        < borderline["sparse", "a"]
        < global_mean
        < 0.95
        < borderline["good", "a"]
    )
    assert (
        borderline["mixed", "b"] < 0.1
        and borderline["mixed", "a"] > 0.9
        and borderline["bad", "new"] < 0.1
    )


@pytest.mark.parametrize("strength", [5, 40])
def test_estimate_prior_strength_recovers_true_value(spark, strength):
    rng = np.random.default_rng(strength)
    sizes = rng.integers(1, 200, 3000)
    successes = rng.binomial(
        sizes, rng.beta(0.7 * strength, 0.3 * strength, len(sizes))
    )
    groups = spark.createDataFrame(
        list(zip(sizes.tolist(), successes.astype(float).tolist())),
        "n long, good double",
    )
    assert _estimate_prior_strength(groups, []) == pytest.approx(strength, rel=0.15)


def test_handles_edge_case_rows_and_labels(spark):
    clean = [generate_prose(seed, 100) for seed in range(30)]
    # Synthetic low-quality text: uppercase words with exclamation marks.
    low_quality = [text.upper().replace(" ", "!! ") for text in clean]
    docs = documents(
        spark,
        [
            *clean,
            *low_quality,
            *EDGE_CASE_TEXTS[:3],
            "SHOUT!! " * 100_000,
            {"doc_id": None, "text": clean[0]},
        ],
    )
    docs = with_clashing_columns(
        docs.union(docs), "quality", "score", "host", "features"
    )
    label_rows = [
        *((doc_id, int(doc_id < 30)) for doc_id in range(0, 60, 2)),
        (0, 1),
        (1, None),
        (999, 0),
        (None, 0),
    ]
    labels = table(
        spark,
        LABELS,
        [{"doc_id": doc_id, "quality": quality} for doc_id, quality in label_rows],
    )
    classifier = fit_classifier(docs, labels, sample_rows=24)
    rows = records(
        score_quality(docs, classifier, lit("one host"), col("lang")), "doc_id"
    )
    assert rows[::2] == rows[1::2]
    assert [row["kept"] for row in rows[::2]] == [True] * 31 + [False] * 34


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    classifier = fit_classifier(empty_df, table(spark, LABELS, []))
    assert score_quality(empty_df, classifier, col("source"), col("lang")).isEmpty()
    scored_df = score_quality(
        documents(spark, ["a tie"]), classifier, col("source"), col("lang")
    )
    assert values(scored_df, "score", "kept") == [(0.5, True)]


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Example.com/en/1?x=/y/",
        "http://blog.example.com/top.html",
        "not a url",
        None,
    ]
    actual = evaluate(
        spark, array(url_host(col("url")), url_section(col("url"))), "url string", urls
    )
    assert actual == [
        ["example.com", "en"],
        ["blog.example.com", ""],
        [None, None],
        [None, None],
    ]


def test_held_out_accuracy(spark, corpus_dir, corpus):
    rows = records(document_quality(spark, corpus_dir))
    assert len(rows) == len(corpus)
    held_out = [(corpus[row["doc_id"]], row["kept"]) for row in rows if row["held_out"]]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    kept == quality
                    for doc, kept in held_out
                    if doc["quality"] == quality and doc["text"]
                ]
            )
            > 0.9
        )
