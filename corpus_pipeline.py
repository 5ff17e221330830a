"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, data_dir) and works on what the one before it
kept; ``data_dir`` holds the tables to learn from.  ``run`` writes every
stage's result as Parquet before the next one starts, so a later failure loses
only its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import materialize
from cardrisk.llm.language_id import language_dictionaries, language_of
from cardrisk.llm.packing import pack_documents
from cardrisk.llm.quality_model import quality_score, train_quality_model
from cardrisk.llm.simhash import near_duplicate_groups
from cardrisk.llm.storage import new_folder, use_checkpoint_folder
from cardrisk.llm.tokenizer import read_tokenizer


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; texts that are missing or hold no letter go."""
    return docs.where(~language_of(F.col("text"), language_dictionaries(docs))["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    model = train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Ids may repeat or be missing, so rows are numbered first.  A document
    without an id stays only if none in its group has one.
    """
    use_checkpoint_folder(spark)
    numbered = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")))
    groups = near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words=4, most_bits=4)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(numbered.select("row", "doc.doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    return numbered.join(first.select("row"), "row", "left_semi").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048, one row per piece."""
    return pack_documents(docs, read_tokenizer(), end_id=1)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    path = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
