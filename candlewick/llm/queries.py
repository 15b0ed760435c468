"""Runnable jobs ``(spark, base_dir) -> DataFrame`` over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.byte_pairs import decode_ids, encode_texts, read_ranks, tokenizer_file
from candlewick.llm.exact_dedup import exact_duplicates
from candlewick.llm.interleaving import interleaved_shards
from candlewick.llm.licenses import license_notices
from candlewick.llm.nearest import nearest_vectors
from candlewick.llm.packing import pack_documents
from candlewick.llm.pages import main_texts
from candlewick.llm.phrases import collocations
from candlewick.llm.prefix_tree import end_digests, prefix_tree
from candlewick.llm.repeated_bytes import remove_repeated_bytes
from candlewick.llm.repeated_passages import remove_repeated_passages
from candlewick.llm.shingle_join import similar_documents
from candlewick.llm.toxicity import Lexicon, learn_lexicon, toxicity_scores

#: Documents that score as much or more count as toxic.
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_lexicon(spark: SparkSession, base_dir: str) -> Lexicon:
    """Lexicon learned from the labelled documents that are not held out."""
    labels = _table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return learn_lexicon(_table(spark, base_dir, "documents").select("doc_id", "text").join(labels, "doc_id").select("text", "toxic"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it counts as toxic."""
    scores = toxicity_scores(_table(spark, base_dir, "documents"), toxicity_lexicon(spark, base_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies of every document and the one that stays."""
    return exact_duplicates(_table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text they decode to."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = decode_ids(encode_texts(_table(spark, base_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"), read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def documents_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    left = remove_repeated_bytes(_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    left = remove_repeated_passages(_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(_table(spark, base_dir, "documents"), width=4, percent=85)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(_table(spark, base_dir, "embeddings"), "vec_id % 20 = 0")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article text of every web page."""
    return main_texts(_table(spark, base_dir, "pages"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(_table(spark, base_dir, "documents"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language."""
    return collocations(_table(spark, base_dir, "documents"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place of every document, with 16 shards of equal row counts that all have the mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    slim = _table(spark, base_dir, "documents").select("doc_id", "source", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = interleaved_shards(slim, 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def conversation_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every common beginning of conversations with its place in their tree and a digest of those that end there."""
    nodes, ends = prefix_tree(turns, conversations)
    none = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(end_digests(ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"))
