"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it has kept and returns
them with the same columns, without what it rejects; the last one returns the
places of all pieces in their sequences. Every row has a key of its own,
``row_key``, by which decisions and new texts come back to it: ``doc_id`` may be
missing or repeated. Keys are in the order of ``doc_id``, rows without one first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.byte_pairs import read_ranks, tokenizer_file
from candlewick.llm.exact_dedup import exact_duplicates
from candlewick.llm.packing import pack_documents
from candlewick.llm.queries import TOXIC_SCORE, toxicity_lexicon
from candlewick.llm.repeated_passages import remove_repeated_passages
from candlewick.llm.shingle_join import similar_documents
from candlewick.llm.toxicity import toxicity_scores
from candlewick.sources.storage import run_dir, write_table


ROW_KEY = "row_key"


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, as a stored table, so that a key stays with its row however often it is read."""
    if ROW_KEY in docs.columns:
        return docs
    # Rows that share an id or have none are ordered by their place, so that they are dealt over many tasks.
    placed = docs.withColumn(ROW_KEY, F.monotonically_increasing_id())
    ordered = placed.repartitionByRange("doc_id", ROW_KEY).sortWithinPartitions("doc_id", ROW_KEY)
    folder = run_dir(spark, "corpus_rows")
    write_table(ordered.withColumn(ROW_KEY, F.monotonically_increasing_id()), folder)
    return spark.read.parquet(folder)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row key is not among the ``doc_id`` of the rejected."""
    return docs.join(rejected.select(F.col("doc_id").alias(ROW_KEY)), ROW_KEY, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit; the lexicon comes from the labels in ``sf_dir``."""
    docs = with_row_keys(spark, docs)
    return _without(docs, toxicity_scores(docs, toxicity_lexicon(spark, sf_dir), id_col=ROW_KEY).where(F.col("score") >= TOXIC_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    docs = with_row_keys(spark, docs)
    return _without(docs, exact_duplicates(docs, id_col=ROW_KEY).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    docs = with_row_keys(spark, docs)
    return _without(docs, similar_documents(docs, id_col=ROW_KEY).where("component_id <> doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has; documents that consist of such passages go."""
    docs = with_row_keys(spark, docs)
    left = remove_repeated_passages(docs, id_col=ROW_KEY, keep_layout=True).where("n_removed < n_words or n_words = 0")
    texts = left.select(F.col("doc_id").alias(ROW_KEY), F.col("kept").alias("_left_text"))
    new = {"text": F.col("_left_text"), "n_chars": F.length("_left_text").cast("long")}
    return docs.drop("text").join(texts, ROW_KEY).select(*(new.get(c, F.col(c)).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return pack_documents(docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of one folder; what each keeps is written before the next one reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
