"""Corpus table definitions and default configuration for the built-in queries and pipeline stages."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from airlens.llm.columns import nested_literal, filter_by_doc_ids
from airlens.llm.mixing import MixLevel, MixConfig
from airlens.schemas import TableSpec
from airlens.sources.tables import read_table_parallel, read_table

log = logging.getLogger(__name__)

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
)
LABELS = TableSpec(
    "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}, key=("doc_id",)
)
PAGES = TableSpec(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, key=("page_id",)
)
EMBEDDINGS = TableSpec(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>"}, key=("vec_id",)
)

SECRET_SETTING = "spark.airlens.pseudonymSecret"
_DEFAULT_SECRET = "airlens"

# Source-to-domain mapping for the smaller domains. Unlisted sources default to "web".
DOMAINS = {
    "src1": "books",
    "src2": "books",
    "src3": "news",
    "src4": "news",
    "src5": "news",
    "src6": "news",
}
DOMAIN_WEIGHTS = {"web": 0.55, "news": 0.25, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_parallel(spark, data_dir, DOCUMENTS)


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents that are labelled as high quality and not flagged as toxic."""
    trusted_labels_df = read_table(spark, data_dir, LABELS).filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return filter_by_doc_ids(read_documents(spark, data_dir), trusted_labels_df)


def build_training_mix() -> MixConfig:
    """Build a mix of 80% of the corpus tokens, upweighting small domains and languages, with equal source weights."""
    domain = coalesce(
        nested_literal(DOMAINS, "map<string, string>")[col("source")], lit("web")
    )
    language_level = MixLevel(col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT)
    return MixConfig(
        [MixLevel(domain, DOMAIN_WEIGHTS), language_level, MixLevel(col("source"))],
        share=0.8,
        max_epochs=2,
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret. The public fallback gives reproducible results but is insecure."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return secret or _DEFAULT_SECRET


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in ``tokenizer_dir``, which defaults to the local directory in ``TOKENIZER_DIR``."""
    if tokenizer_dir is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise RuntimeError(
                "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
            )
        tokenizer_dir = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{tokenizer_dir}/word_bpe_49k.json"
