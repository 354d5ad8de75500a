"""The corpus jobs: each takes a session and a folder of tables and returns its full result."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.llm.bytepairs import encode_byte_pairs, read_vocabulary
from quotecraft.llm.chat import conversation_digests, format_conversations, text_part
from quotecraft.llm.manifest import merkle_manifest
from quotecraft.llm.mixing import mix_sources
from quotecraft.llm.negatives import hard_negatives
from quotecraft.llm.neighbours import search
from quotecraft.llm.passages import repeated_paragraphs
from quotecraft.llm.pieces import encode_pieces, read_model
from quotecraft.llm.quality import QualitySettings, quality_score, train_quality
from quotecraft.llm.secrets import scan_secrets
from quotecraft.llm.simhash import simhash_groups
from quotecraft.llm.tables import read_table
from quotecraft.llm.toxicity import ToxicitySettings, labelled_sample, toxicity_score, train_toxicity
from quotecraft.llm.vectors import vector_groups


def _fold(folds: int) -> Column:
    """A stable fold number of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """The score column, learned from the labels outside fold 0 of 5."""
    settings = ToxicitySettings()
    examples = labelled_sample(docs, labels, "toxic", _fold(5) != 0, settings.max_rows)
    return toxicity_score(F.col("text"), train_toxicity(examples, settings))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, chosen by id, is held out from learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    score = _toxicity(docs, read_table(spark, base, "labels"))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def clean_of_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score one half or more."""
    return docs.where(_toxicity(docs, labels) < 0.5)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest doc_id among its near copies."""
    return simhash_groups(read_table(spark, base, "documents"))


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate secret in the documents with the forest's score and verdict."""
    return scan_secrets(read_table(spark, base, "documents")).select(
        "doc_id", "path", "nth", "value", "before", "after", "score", "is_secret")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a third of them, chosen by id, is held out from learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    settings = QualitySettings()
    examples = labelled_sample(docs, read_table(spark, base, "labels"), "quality", _fold(3) != 1, settings.max_rows)
    model = train_quality(docs, examples, settings)
    return docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality_score(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents with small sources repeated and large ones thinned, in a shuffled order."""
    return mix_sources(read_table(spark, base, "documents"))


def piece_encodings(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of every document, with merge-dropout, and whether they decode to the text."""
    return encode_pieces(read_table(spark, base, "documents").select("doc_id", "text"), read_model())


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return search(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every vector with its number of near copies and the smallest vec_id among its group."""
    return vector_groups(read_table(spark, base, "embeddings"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """The passages that documents share, one row for each of their paragraphs and documents."""
    return repeated_paragraphs(read_table(spark, base, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations (conv_id, turn, role, text) and read their counts and digests back."""
    return conversation_digests(format_conversations(turns.withColumn("parts", text_part(F.col("text")))))


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Merkle digests and proofs of all documents, checked against a copy in which some texts were changed.

    The changed copy has every fifth text, chosen by id, in lower case; its rows must fail the check
    unless they had no capital letters.
    """
    docs = read_table(spark, base, "documents")
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    checked = merkle_manifest(docs, F.when(_fold(5) == 0, lower).otherwise(F.col("text")))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")


def byte_pair_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each document's byte-pair ids, and the digest of the text decoded from them."""
    return encode_byte_pairs(read_table(spark, base, "documents").select("doc_id", "text"), read_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """For every hundredth vector, near ones of its label and, for each, the best of other labels that score clearly less.

    A seventh of the labels, chosen by id, are moved on by one, so that near vectors of other labels exist.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double"))
                        .otherwise(F.floor(256 * x.cast("double")).cast("double")))
    vectors = read_table(spark, base, "embeddings").select("vec_id", label.alias("label"), whole.alias("embedding"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
