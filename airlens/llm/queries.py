"""Predefined queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    crc32,
    floor,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from airlens.llm import recipe
from airlens.llm.bpe import encode_texts
from airlens.llm.columns import nested_literal, null_to_empty, words
from airlens.llm.kneser_ney import score_texts, train_language_model
from airlens.llm.language import fit_language_samples, identify_languages
from airlens.llm.line_dedup import drop_duplicate_lines
from airlens.llm.line_index import build_line_index
from airlens.llm.manifest import build_manifest
from airlens.llm.minhash import MinHash
from airlens.llm.mixing import mix_documents
from airlens.llm.near_duplicates import find_near_duplicate_groups
from airlens.llm.pii import pseudonymise
from airlens.llm.quality_classifier import (
    fit_classifier,
    extract_page_text,
    score_quality,
    url_host,
    url_section,
)
from airlens.llm.quality_rules import apply_quality_rules, fit_log_ratios
from airlens.llm.sharding import assign_shards
from airlens.llm.versions import compare_versions
from airlens.llm.whitening import (
    prepare_training_vectors,
    fit_whitening,
    is_valid_vector,
    pad_vector,
    whiten,
)
from airlens.session import written_out
from airlens.sources.tables import read_table_parallel, read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = recipe.read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(1, of=3)
    )
    predictions = identify_languages(
        docs, fit_language_samples(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(
        recipe.read_documents(spark, data_dir), MinHash(shingle_words=2)
    ).drop("n_rows")


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model of the corpus. A seventh are held out from training."""
    docs = recipe.read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(2, of=7)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token IDs and decoded text."""
    docs = recipe.read_documents(spark, data_dir)
    encoded_df = encode_texts(
        docs, recipe.get_tokenizer_path(tokenizer_dir), with_decoded=True
    )
    return encoded_df.select("doc_id", "n_tokens", *token_checksums())


def token_checksums() -> list[Column]:
    """Build SHA-256 checksum columns for the space-separated decimal token IDs and the decoded text."""
    serialised_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return [
        sha2(serialised_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results, using documents labelled good as the trusted corpus."""
    docs = recipe.read_documents(spark, data_dir)
    evaluated_df = apply_quality_rules(
        docs, fit_log_ratios(docs, recipe.read_trusted_documents(spark, data_dir))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio"
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so changing their count forces a reshard."""
    docs = recipe.read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(null_to_empty("text"))
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, num_shards).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def fingerprint_report(versions: DataFrame) -> DataFrame:
    """Return each document's fingerprint and its similarity to the row's ``edited_text`` and ``next_text``."""
    return compare_versions(versions, ["edited", "next"]).select(
        "doc_id",
        length(null_to_empty("text")).cast("long").alias("n_chars"),
        sha2(null_to_empty("edited_text"), 256).alias("edited_sha256"),
        col("own.fingerprint").alias("fingerprint"),
        col("edited.fingerprint").alias("edited_fingerprint"),
        col("to_edited.likeness").alias("near_edited"),
        col("to_next.likeness").alias("near_next"),
        size("to_edited.removed").alias("n_removed"),
        size("to_edited.added").alias("n_added"),
        col("to_edited.width").alias("width_needed"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being good. A fifth of the labels are held out from training.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = recipe.read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    classifier = fit_classifier(
        docs, read_table(spark, data_dir, recipe.LABELS).filter(~held_out)
    )
    return score_quality(docs, classifier, col("source"), col("lang")).withColumn(
        "held_out", held_out
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page's quality from its text and the other pages under its host and top-level directory."""
    classifier = fit_classifier(
        recipe.read_documents(spark, data_dir),
        read_table(spark, data_dir, recipe.LABELS),
    )
    pages = read_table_parallel(spark, data_dir, recipe.PAGES)
    url = col("url")
    texts = pages.select(
        col("page_id").alias("doc_id"),
        url,
        extract_page_text(col("html")).alias("text"),
    )
    return score_quality(
        texts, classifier, url_host(url), url_section(url)
    ).withColumnRenamed("doc_id", "page_id")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of its PII replacements."""
    pseudonymised_df = pseudonymise(
        recipe.read_documents(spark, data_dir), recipe.get_pseudonym_secret(spark)
    )
    return pseudonymised_df.select(
        "doc_id",
        "text",
        size("pii_spans").cast("long").alias("n_pseudonyms"),
        "pii_spans",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix: one row per document occurrence, with its domain, language, source and word count."""
    docs = recipe.read_documents(spark, data_dir)
    token_counts = written_out(
        docs.select(
            "doc_id",
            "lang",
            "source",
            size(words("text")).cast("long").alias("n_tokens"),
        )
    )
    target_mix = recipe.build_training_mix()
    domain = target_mix.levels[0].attribute.alias("domain")
    return mix_documents(token_counts, target_mix, col("n_tokens")).select(
        "doc_id", "epoch", domain, "lang", "source", "n_tokens"
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, num_components: int = 4, scale: int = 256
) -> DataFrame:
    """Whiten valid embeddings, returning one row per embedding and leading principal component.

    Values are first quantised by rounding down to multiples of ``1 / scale``. ``deviation`` is the exact squared
    distance from the mean in quantised units, multiplied by the square of the distinct vector count ``n``. It is null
    on 64-bit overflow.
    """
    valid_df = read_table(spark, data_dir, recipe.EMBEDDINGS).filter(
        is_valid_vector("embedding")
    )
    quantised_df = valid_df.select(
        "vec_id", transform("embedding", lambda x: floor(scale * x)).alias("vector")
    )
    train_df = prepare_training_vectors(quantised_df, "vector")
    model = fit_whitening(train_df, num_components)

    dimension_sums = (
        train_df.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast("decimal(38, 0)")))
    )
    mean_divmods = [
        divmod(int(total), model.count) for _, total in sorted(dimension_sums.collect())
    ]
    n = lit(model.count).cast("long")

    def square_deviation(x: Column, mean_divmod: Column) -> Column:
        scaled_diff = try_subtract(
            try_multiply(n, try_subtract(x, mean_divmod[0])), mean_divmod[1]
        )
        return try_multiply(scaled_diff, scaled_diff)

    squares = zip_with(
        pad_vector(col("vector"), model.dimension),
        nested_literal(mean_divmods, "array<array<long>>"),
        square_deviation,
    )
    deviation = aggregate(squares, lit(0).cast("long"), lambda acc, x: try_add(acc, x))
    whitened_df = whiten(
        quantised_df.withColumn("deviation", deviation), model, "vector"
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(nested_literal(model.explained, "array<double>"), col("place")).alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines and those dropped as boilerplate, with a checksum of the remaining text."""
    docs = recipe.read_documents(spark, data_dir)
    deduplicated_df = drop_duplicate_lines(docs, build_line_index(docs))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def verification_report(docs: DataFrame, received_df: DataFrame) -> DataFrame:
    """Verify ``received_df`` against the manifest of ``docs``. Each Merkle proof is reported as a checksum."""
    verification_df = build_manifest(docs).verify(received_df)
    sibling_hashes = array_join(
        transform("proof", lambda step: concat(step["before"], step["after"])), ""
    )
    proof_sha256 = sha2(sibling_hashes, 256).alias("proof_sha256")
    return verification_df.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
