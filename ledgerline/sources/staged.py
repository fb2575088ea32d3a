"""Staged rows from any DataFrame: columns cast to the staging types, nothing checked.

A value that cannot be cast becomes null, and a row with a null field does not fit the
stored types, so it ends up as an insert failure rather than stopping the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import STAGED_SCHEMA


def staged_source(df: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Project ``df`` onto the staging schema with safe casts. ``batch_id`` tags every
    row with one batch ID when the input has none."""
    cols = []
    for field in STAGED_SCHEMA.fields:
        if field.name == "batch_id" and batch_id is not None:
            cols.append(F.lit(batch_id).alias("batch_id"))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
