"""The corpus pipeline: from raw documents to shuffled, deduplicated, encoded training text.

Each stage takes a session, the documents kept so far and the folder with the
other tables, and returns a DataFrame.  Between stages the documents are written
as Parquet, so a stage starts from files and a lost executor costs only its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecraft.llm.jobs import clean_of_toxicity
from quotecraft.llm.mixing import mix_sources
from quotecraft.llm.pieces import encode_pieces, read_model
from quotecraft.llm.secrets import mask_secrets, scan_secrets
from quotecraft.llm.simhash import one_of_each_group
from quotecraft.llm.tables import read_table, stored


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    return clean_of_toxicity(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    return mask_secrets(docs, scan_secrets(docs))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin sources towards a flatter mixture, in a shuffled order; ``copy`` numbers the copies."""
    return mix_sources(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids, split differently in each copy of a document."""
    return encode_pieces(docs, read_model(), keys=("doc_id", "copy"))


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, applied to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
