import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads the given columns of a sample table as a list of tuples."""

    def read_columns(table, *columns):
        rows = pq.read_table(
            f"{sample_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_columns
