"""Fixture that loads the sample documents as (doc_id, text) tuples."""

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_rows


@pytest.fixture(scope="session")
def sample_rows(sample) -> list[tuple[int, str]]:
    return collect_rows(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )
