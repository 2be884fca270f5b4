"""The corpus jobs: each applies one operator to a whole landed table.

A job takes the session and the folder of the tables.  It returns digests of its
operator's output (counts, checksums), so that two runs can be compared cheaply;
the texts, ids and files themselves come from the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir, work_dir
from ridelake.llm.collocations import collocations
from ridelake.llm.credentials import find_secrets, learn_formats
from ridelake.llm.decontamination import covered_words, find_test_items
from ridelake.llm.embedding_dedup import near_duplicate_vectors
from ridelake.llm.encoding import tokenizer_file
from ridelake.llm.language import identify_languages, learn_languages
from ridelake.llm.packing import cut_documents, most_pieces, pack_pieces
from ridelake.llm.quality_rules import judge
from ridelake.llm.simhash import near_duplicate_groups
from ridelake.llm.token_counts import count_section_tokens
from ridelake.llm.token_files import read_token_files, with_ids_crc32, write_token_files
from ridelake.llm.tree_bpe import decode_ids, encode_texts

BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as ORC files and read back where each one lies."""
    folder = work_dir(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), folder, tokenizer_file(BYTE_BPE), end_id=2)
    return with_ids_crc32(read_token_files(spark, folder))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and group the near-duplicates."""
    groups = near_duplicate_groups(_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document's tokens into sequences of 1,024."""
    docs = _table(spark, root, "documents")
    return pack_pieces(cut_documents(docs, tokenizer_file(BYTE_BPE), end_id=0, with_ids=False), most_pieces(docs))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Link embeddings with a cosine of 0.95 or more and keep one of each group."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and judge it by the quality rules."""
    return judge(_table(spark, root, "documents"))


def tree_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the multilingual ranks and decode it again."""
    ranks = tokenizer_file(MULTILINGUAL_RANKS)
    return decode_ids(encode_texts(_table(spark, root, "documents"), ranks), ranks)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with a network that never saw the held-out quarter."""
    docs = _table(spark, root, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    net = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), net).select("doc_id", "held_out", "lang_pred", "score")


def section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of every line of every document, each document encoded once."""
    return count_section_tokens(_table(spark, root, "documents"), tokenizer_file(BYTE_BPE))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find the secrets in every document, formats learned from the same corpus."""
    docs = _table(spark, root, "documents")
    return find_secrets(docs, learn_formats(docs))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Find the test items of the benchmark in every document."""
    found = find_test_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        F.col("doc_id").cast("long"), "n_words", covered_words("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Rank the phrases of each language whose words belong together."""
    return collocations(_table(spark, root, "documents"))
