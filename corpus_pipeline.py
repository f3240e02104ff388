"""Prepare the documents table for training: from raw texts to sequences.

Each stage takes (spark, documents, table folder) and returns the documents
for the next one; the last returns packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.llm.common import read_table, stored
from registrar.llm.near_copies import drop_near_copies
from registrar.llm.packing import pack_documents
from registrar.llm.repeated_lines import drop_repeats
from registrar.llm.source_mix import mix_documents
from registrar.llm.word_languages import keep_languages

STAGES = [
    ("languages", keep_languages),
    ("repeated-lines", drop_repeats),
    ("near-copies", drop_near_copies),
    ("source-mix", mix_documents),
    ("sequences", pack_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``, storing each result."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
