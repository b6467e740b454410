"""File export writers. Each export overwrites the previous one."""

from pyspark.sql import DataFrame

DEFAULT_OBJECT_PATH = "exports/{table_name}.parquet"


def object_path(table_name: str, template: str = DEFAULT_OBJECT_PATH) -> str:
    """An export's path below its root. A blank template means ``{table_name}.parquet``."""
    path = (template.strip() or "{table_name}.parquet").format(table_name=table_name)
    if any(segment in ("", ".", "..") for segment in path.split("/")):
        raise ValueError(
            f"An export path must name a folder below its root, got {path!r}"
        )
    return path


def export_parquet(df: DataFrame, uri: str) -> None:
    """Write a directory of Parquet files to any file system accessible to Spark."""
    df.write.mode("overwrite").parquet(uri)


def export_json_lines(df: DataFrame, uri: str) -> None:
    """Write one JSON object per row, including null fields."""
    df.write.mode("overwrite").json(uri, ignoreNullFields=False)
