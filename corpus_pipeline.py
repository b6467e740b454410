"""Convert raw documents to training tokens: filter, deduplicate, pseudonymise, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a data directory with ``documents`` and ``labels``.
Every stage except the last returns the ``documents`` schema and drops any extra columns, regardless of name.
All stages return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from airlens.llm import recipe
from airlens.llm.bpe import encode_texts
from airlens.llm.mixing import mix_documents
from airlens.llm.near_duplicates import drop_near_duplicates
from airlens.llm.pii import pseudonymise
from airlens.llm.quality_rules import apply_quality_rules, fit_log_ratios
from airlens.llm.queries import token_checksums
from airlens.session import written_out

COLUMNS = list(recipe.DOCUMENTS.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or dissimilar to the trusted documents in ``sf_dir``.

    Null and empty texts are dropped. Texts are evaluated without truncation, a document exactly at a threshold is
    kept, and duplicate rows get the same result.
    """
    log_ratios = fit_log_ratios(docs, recipe.read_trusted_documents(spark, sf_dir))
    return apply_quality_rules(docs, log_ratios).filter("kept").select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8.

    Identical rows are deduplicated. Texts with no words and rows with a null id never match and are always kept.
    Texts are compared without truncation, and the threshold is inclusive.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` for modified documents. No documents are dropped.

    Null and empty texts are unchanged, and duplicate rows get the same pseudonyms. Texts and PII values are
    processed without truncation. When matches overlap, secrets take precedence over other PII types.
    """
    pseudonymised_df = pseudonymise(docs, recipe.get_pseudonym_secret(spark))
    n_chars = when(size("pii_spans") > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymised_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture weights. A document used in two epochs appears twice.

    Texts with no words are dropped. A null language or source forms its own group, and duplicate rows are sampled
    together. Texts are never truncated, and ties in the seeded order are broken by id.
    """
    return mix_documents(docs.select(COLUMNS), recipe.build_training_mix()).select(
        COLUMNS
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and of the decoded text.

    Null and empty texts produce no tokens, nothing is truncated, and duplicate rows are each encoded.
    """
    encoded_df = encode_texts(docs, recipe.get_tokenizer_path(), with_decoded=True)
    return encoded_df.select(
        "doc_id", "n_tokens", *token_checksums(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in the shared directory."""
    docs = recipe.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written_out(stage(spark, docs, sf_dir))
    return docs
