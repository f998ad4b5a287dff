"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.language import UNKNOWN, identify_languages, language_model
from newslake.llm.mixture import TOKEN_SHARE, sampling_rates
from newslake.llm.near_duplicates import near_duplicate_documents
from newslake.llm.packing import pack_documents
from newslake.llm.secrets import find_secrets, redact_secrets
from newslake.llm.tokens import tokenizer_path
from newslake.session import new_run_folder
from newslake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or of uncertain language; lang becomes the language found."""
    found = identify_languages(docs, language_model(docs))
    known = found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous"))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one document of each near-duplicate group; documents without an id stay.

    Of equal rows one stays.  Rows that share an id but differ are one document to the
    search, so they stay or go together.
    """
    copies = near_duplicate_documents(docs).where("NOT kept").select("doc_id")
    rest = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    single = rest.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return single.unionByName(rest.join(repeated, "doc_id", "left_semi").select(*docs.columns).distinct())


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts; every document stays."""
    clean = redact_secrets(find_secrets(docs))
    changed = F.when(F.size("secrets") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(*docs.columns)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three quarters of the tokens so that small sources, languages and topics weigh more."""
    return sampling_rates(docs, token_share=TOKEN_SHARE).where("sampled").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", redact_documents),
    ("mixture", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` of ``sf_dir``; each stage's rows are written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
