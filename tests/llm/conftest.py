import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def small_dir(data_root):
    """Directory of realistic tables, small enough for the brute-force reference implementations."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
