"""Read a test table into Python rows, for the brute-force models."""

import os

import pyarrow.parquet as pq


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
