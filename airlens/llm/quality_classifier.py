"""Document quality scoring that combines a text classifier with site-level priors.

The model is hierarchical: each host's rate of good documents varies around the corpus rate, and each path's rate
around its host's. Both variances are estimated from the data (empirical Bayes) and determine how many documents a
host or path needs to outweigh the prior from its parent. The classifier's evidence for a document then updates the
posterior of its path.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    struct,
    try_parse_url,
    xxhash64,
    zip_with,
)

from airlens.llm.columns import (
    bind,
    count_characters,
    null_to_empty,
    non_blank_lines,
    words,
)
from airlens.llm.spelling import BUCKETS, fit_trigram_model, score_spelling
from airlens.llm.workers import distribute_package
from airlens.operators.joins import null_safe_join
from airlens.session import written_out

# Character classes whose frequencies are features: uppercase letters, digits, periods and commas, and other symbols.
_CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", "[.,]", r"[^\p{L}\s\p{N}\p{M}.,]")
_NUM_FEATURES = 6 + len(_CHARACTER_CLASSES)
# One in this many positive examples is also reversed and added as a synthetic negative.
_EXAMPLES_PER_SYNTHETIC_NEGATIVE = 8
_FITTING_TASKS = 16
_L2_PENALTY = 1.0
# Bounds on prior strength, as document pseudo-counts. The upper bound applies when sibling groups do not differ.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e12
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class DocumentClassifier:
    """Logistic regression on text statistics and a ``spelling`` score. ``prior`` is the positive rate in training.

    Text statistics are clipped to their training range, ``extremes``, to avoid extrapolation.
    """

    weights: tuple[float, ...]
    intercept: float
    prior: float
    spelling: np.ndarray
    extremes: np.ndarray

    def log_odds(self, text: Column) -> Column:
        feature_bounds = lit(self.extremes.tolist())
        clipped = zip_with(
            _extract_text_features(text),
            feature_bounds,
            lambda x, bounds: least(greatest(x, bounds[0]), bounds[1]),
        )
        features = array_append(clipped, score_spelling(text, self.spelling))
        terms = zip_with(
            features, lit(list(self.weights)), lambda feature, weight: feature * weight
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> DocumentClassifier:
    """Train a ``quality`` classifier (1 good, 0 bad) on up to ``sample_rows`` labelled documents, sampled by ID hash.

    Null labels are ignored and multiple labels for a document are averaged. With no training examples, every text
    scores 0.5. Labelled negatives tend to be separable by text statistics alone, so some positives are reversed and
    added as synthetic negatives. Like gibberish, these can only be detected by their spelling score.
    """
    mean_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )
    grouped_texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
    )
    train_df = written_out(grouped_texts.agg(F.min("text").alias("text")))
    spelling_model = fit_trigram_model(train_df.coalesce(_FITTING_TASKS))
    text = col("text")
    spelling_scores = [
        score_spelling(variant, spelling_model) for variant in (text, reverse(text))
    ]
    examples = sorted(
        train_df.select(
            "doc_id", "quality", _extract_text_features(text), *spelling_scores
        ).collect()
    )
    if not examples:
        return DocumentClassifier(
            (0.0,) * _NUM_FEATURES,
            0.0,
            0.5,
            np.zeros(BUCKETS),
            np.zeros((_NUM_FEATURES - 1, 2)),
        )
    _, targets, text_features, forward_scores, reversed_scores = map(
        np.array, zip(*examples)
    )
    synthetic_negatives = np.column_stack([text_features, reversed_scores])[
        targets == 1
    ][::_EXAMPLES_PER_SYNTHETIC_NEGATIVE]
    features = np.vstack(
        [np.column_stack([text_features, forward_scores]), synthetic_negatives]
    )
    targets = np.append(targets, np.zeros(len(synthetic_negatives)))
    means = features.mean(axis=0)
    scales = np.maximum(features.std(axis=0), 1e-3)
    intercept, *weights = _fit_logistic_regression((features - means) / scales, targets)
    weights = np.array(weights) / scales
    prior = (targets.sum() + 1) / (len(targets) + 2)
    intercept = float(intercept - weights @ means)
    feature_bounds = np.quantile(text_features, [0, 1], axis=0).T
    return DocumentClassifier(
        tuple(weights.tolist()), intercept, float(prior), spelling_model, feature_bounds
    )


def score_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path`` and the following quality probabilities for each input row.

    - ``document_score``: based on the full text alone.
    - ``host_score`` and ``path_score``: the posterior rates of good documents for the host and path.
    - ``score``: based on the text and all *other* documents on its site; ``kept`` is true if at least ``threshold``.

    Null text is scored as empty, and text with no words is never kept. Documents with a null host fall back to the
    corpus rate; a null path forms its own group. Duplicate rows are counted individually and get identical scores.
    Empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    distribute_package(docs.sparkSession)
    text = col("text")
    site_cols = [host.cast("string").alias("host"), path.cast("string").alias("path")]
    has_word = coalesce(text.rlike(r"\S"), lit(False)).alias("has_word")
    scored_df = written_out(
        docs.select(
            "doc_id", *site_cols, has_word, classifier.log_odds(text).alias("log_odds")
        )
    )
    scored_df = scored_df.withColumn("document_score", _sigmoid(col("log_odds")))
    global_mean = scored_df.agg(avg("document_score")).first()[0] or 0.5

    path_aggs = [count("*").alias("path_n"), F.sum("document_score").alias("path_good")]
    path_stats = written_out(
        scored_df.filter("host IS NOT NULL").groupBy("host", "path").agg(*path_aggs)
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
    )
    host_strength = _estimate_prior_strength(
        host_stats.selectExpr("host_n AS n", "host_good AS good"), []
    )
    path_strength = _estimate_prior_strength(
        path_stats.selectExpr("host", "path_n AS n", "path_good AS good"), ["host"]
    )

    def shrink_to_prior(
        good_expr: str, count_expr: str, prior: Column | float, strength: float
    ) -> Column:
        return coalesce(
            (expr(good_expr) + strength * prior) / (expr(count_expr) + strength),
            lit(global_mean),
        )

    # Leave-one-out priors avoid double counting: a path uses its host's other paths, a document uses other documents.
    path_prior = shrink_to_prior(
        "host_good - path_good", "host_n - path_n", global_mean, host_strength
    )
    document_prior = shrink_to_prior(
        "path_good - document_score", "path_n - 1", path_prior, path_strength
    )
    score = _sigmoid(
        col("log_odds") - _logit(lit(classifier.prior)) + _logit(document_prior)
    )
    return null_safe_join(
        scored_df,
        null_safe_join(path_stats, host_stats, ["host"]),
        ["host", "path"],
        "left",
    ).select(
        "doc_id",
        "host",
        "path",
        "document_score",
        shrink_to_prior("host_good", "host_n", global_mean, host_strength).alias(
            "host_score"
        ),
        shrink_to_prior("path_good", "path_n", path_prior, path_strength).alias(
            "path_score"
        ),
        score.alias("score"),
        (col("has_word") & (score >= threshold)).alias("kept"),
    )


def url_host(url: Column) -> Column:
    """Extract the lowercase host without ``www.``, or null if the URL cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Extract the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def extract_page_text(html: Column) -> Column:
    """Extract approximate visible text, one line per block, excluding the head, scripts, navigation and footer."""
    boilerplate_pattern = (
        r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    )
    lines = regexp_replace(
        regexp_replace(html, boilerplate_pattern, ""),
        r"(?i)</(?:p|div|li|tr|h\d)>|<br\s*/?>",
        "\n",
    )
    return regexp_replace(regexp_replace(lines, "<[^<>]*>", ""), "&amp;", "&")


def _extract_text_features(text: Column) -> Column:
    """Compute log word count, log mean word length, three repetition ratios and character class frequencies."""

    def build_features(parsed: Column) -> Column:
        all_words = parsed["words"]
        lines = parsed["lines"]
        n_chars = parsed["n_chars"]
        n_words = size(all_words)
        consecutive_repeats = F.filter(
            all_words, lambda word, index: word == get(all_words, index - 1)
        )
        return array(
            log1p(n_words),
            log1p(n_chars / (n_words + 1)),
            size(consecutive_repeats) / (n_words + 1),
            (n_words - size(array_distinct(all_words))) / (n_words + 1),
            (size(lines) - size(array_distinct(lines))) / (size(lines) + 1),
            *(
                count_characters(text, char_class) / (n_chars + 1)
                for char_class in _CHARACTER_CLASSES
            ),
        )

    n_chars = length(null_to_empty(text)).alias("n_chars")
    return bind(
        struct(
            words(text).alias("words"), non_blank_lines(text).alias("lines"), n_chars
        ),
        build_features,
    )


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the intercept and weights with damped Newton steps. The L2 penalty keeps them finite on separable data."""
    design_matrix = np.column_stack([np.ones(len(targets)), features])

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = design_matrix @ coefficients
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _L2_PENALTY / 2 * coefficients @ coefficients

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (probs - targets) + _L2_PENALTY * weights
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        if not gradient @ step > 1e-8:
            return weights
        weights -= step


def _estimate_prior_strength(
    group_stats: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the beta-binomial prior strength, as a document pseudo-count, by the method of moments.

    Variance between sibling groups in excess of sampling noise is attributed to differences in their true rates.
    """
    parent_stats = group_stats.groupBy(*parent_keys).agg(
        expr("count(*) - 1 AS freedom"),
        expr("sum(good * good / n) - sum(good) * sum(good) / sum(n) AS scatter"),
        expr("sum(good) / sum(n) * (1 - sum(good) / sum(n)) AS variance"),
        expr("sum(n) - sum(double(n) * n) / sum(n) AS reach"),
    )
    overdispersion, max_overdispersion = parent_stats.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (reach - freedom))"
    ).first()
    if overdispersion is None or overdispersion <= 0 or max_overdispersion <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(max_overdispersion / overdispersion - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    epsilon = lit(_MIN_PROBABILITY)
    return log(greatest(probability, epsilon)) - log(greatest(1 - probability, epsilon))
