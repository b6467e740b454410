"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airlens.llm.recipe import DOCUMENTS
from airlens.session import get_shared_dir
from tests.support import physical_plan, settings, table

# Null, empty and blank texts, non-ASCII whitespace, non-Latin scripts, and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a\xa0b \x85 c\x1fd",
    "ÉCOLE École",
    "你好 世界",
    "\U0001f600 \x00",
]


def documents(
    spark: SparkSession, rows: Iterable[str | None | Mapping], **defaults
) -> DataFrame:
    """Build a documents DataFrame from texts or partial rows. doc_id defaults to the zero-based row index."""
    partial_rows = (row if isinstance(row, Mapping) else {"text": row} for row in rows)
    return table(
        spark,
        DOCUMENTS,
        [{"doc_id": i, **row} for i, row in enumerate(partial_rows)],
        **defaults,
    )


def generate_prose(
    seed: int,
    n_words: int,
    alphabet: str = string.ascii_lowercase,
    vocabulary: int = 2000,
) -> str:
    """Generate synthetic text with Zipf-distributed words. The alphabet determines the vocabulary."""
    vocab_rng = random.Random(alphabet)
    text_rng = random.Random(seed)
    words = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(vocabulary)
    ]
    return " ".join(
        text_rng.choices(
            words, [1 / rank for rank in range(1, vocabulary + 1)], k=n_words
        )
    )


def corrupt_text(text: str, seed: int) -> str:
    """Replace every lowercase letter with a random ASCII lowercase letter."""
    rng = random.Random(seed)
    return "".join(
        rng.choice(string.ascii_lowercase) if char.islower() else char for char in text
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    normalized = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus a few that test name collisions and quoting. Each holds its own name."""
    return docs.withColumns(
        {name: lit(name) for name in (*names, "FIELDS", "fields_", "a.b")}
    )


@contextmanager
def remote_shared_folder(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Temporarily point the shared directory at a ViewFS path that only Hadoop can open."""
    mount_key = f"fs.viewfs.mounttable.{folder.name.replace('_', '')}.link./shared"
    sc = spark.sparkContext
    sc._jsc.hadoopConfiguration().set(mount_key, folder.as_uri())
    sc._jsc.sc().env().conf().set(f"spark.hadoop.{mount_key}", folder.as_uri())
    get_shared_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(
            spark,
            {"spark.checkpoint.dir": f"viewfs://{folder.name.replace('_', '')}/shared"},
        ):
            yield


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", physical_plan(df))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    path = Path(data_dir, "documents.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
        return pa.table(connection.sql(sql))
