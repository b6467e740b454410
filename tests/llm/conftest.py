import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(request, data_root) -> str:
    name = request.config.getoption("--data-set")
    if name == "empty":
        pytest.skip("Every operator has a test of its own for an empty table")
    return f"{data_root}/{name}"


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, dict]:
    """Return the corpus documents keyed by doc_id, merged with their labels where available."""
    docs, labels = (
        pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    labels_by_id = {row["doc_id"]: row for row in labels}
    return {
        row["doc_id"]: {"quality": None, **row, **labels_by_id.get(row["doc_id"], {})}
        for row in docs
    }
