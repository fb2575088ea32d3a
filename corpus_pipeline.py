"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack documents.

    python -c "import corpus_pipeline as p; from ledgerline.session import local_session; p.run(local_session(), '/data/tables').show()"

Each stage is written to the shared checkpoint folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import drop_leaks
from ledgerline.llm.ngram_join import drop_near_copies
from ledgerline.llm.packing import pack_stage
from ledgerline.llm.suffix_dedup import drop_long_repeats
from ledgerline.llm.toxicity import drop_toxic
from ledgerline.session import cut_lineage

STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("long_repeats", drop_long_repeats),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return where each piece is packed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name)
    return docs
