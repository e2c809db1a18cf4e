import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_data):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(f"{sample_data}/{name}.parquet").to_pylist()
