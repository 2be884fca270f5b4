"""From raw documents to packed training sequences, stage by stage.

Every stage works on all that the one before it kept, and its result is written
before the next begins, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir, work_dir
from ridelake.llm.credentials import learn_formats, redact_secrets
from ridelake.llm.encoding import tokenizer_file
from ridelake.llm.language import UNDETERMINED, identify_languages, learn_languages
from ridelake.llm.packing import cut_documents, most_pieces, pack_pieces
from ridelake.llm.quality_rules import keep_passing
from ridelake.llm.queries import BYTE_BPE
from ridelake.llm.simhash import keep_one_of_each_group

# Below this mean probability no language prevails in a text.
MIN_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; texts without letters or of no clear language go.

    Without a single labelled text no language can be learned, and every text with a letter stays.
    """
    net = learn_languages(docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs, net)
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    ensure_checkpoint_dir(spark)
    return keep_one_of_each_group(docs).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and lengths brought up to date."""
    masked = redact_secrets(docs, learn_formats(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    return pack_pieces(cut_documents(docs, tokenizer_file(BYTE_BPE), end_id=0), most_pieces(docs))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
