"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before kept. Its
result is written as Parquet and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textfold.llm.common import stored
from textfold.llm.decontamination import uncontaminated_documents
from textfold.llm.packing import packed_pieces
from textfold.llm.personal_data import masked_documents
from textfold.llm.quality import good_documents
from textfold.llm.simhash import one_per_group
from textfold.sources.tables import table

STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_per_group),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", masked_documents),
    ("packing", packed_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
