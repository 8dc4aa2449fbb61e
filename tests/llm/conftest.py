from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logloom.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_ROWS, Corpus


@pytest.fixture(scope="session")
def corpus(sample_root: Path, tmp_path_factory) -> Corpus:
    """Return the smallest sample plus synthetic edge cases, or the sample selected by TEST_SAMPLE."""
    if sample := os.environ.get("TEST_SAMPLE"):
        return Corpus(sample_root / sample)
    folder = tmp_path_factory.mktemp("corpus")
    for name in SCHEMAS:
        table = pq.read_table(sample_root / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), folder / f"{name}.parquet"
        )
    return Corpus(folder)


@pytest.fixture(scope="session")
def empty_corpus(sample_root: Path, tmp_path_factory) -> Corpus:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in SCHEMAS:
        schema = pq.read_schema(sample_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return Corpus(folder)
