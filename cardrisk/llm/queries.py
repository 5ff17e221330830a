"""Jobs over a data folder: each applies one operator to a whole table.

Every function takes the session and the folder with the Parquet tables.
Where the operator returns ids or texts, the job returns counts and checksums
of them, which are enough to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import materialize
from cardrisk.llm.language_id import identify_languages, language_dictionaries
from cardrisk.llm.licenses import scan_licenses
from cardrisk.llm.packing import pack_documents
from cardrisk.llm.pieces import decode_pieces, read_piece_model, segment_texts
from cardrisk.llm.quality_model import score_quality, train_quality_model
from cardrisk.llm.quality_rules import apply_quality_rules, learn_rules, text_statistics
from cardrisk.llm.simhash import near_duplicate_groups
from cardrisk.llm.storage import new_folder, use_checkpoint_folder
from cardrisk.llm.token_files import read_token_files, write_token_files
from cardrisk.llm.tokenizer import read_tokenizer
from cardrisk.llm.url_filter import judge_urls
from cardrisk.llm.vector_search import largest_inner_products


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int):
    """Which of ``folds`` parts a document belongs to, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, read them back, and return each document's place and checksum."""
    path = new_folder(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), path, read_tokenizer(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and identifier tags in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece, with the checksum of its ids."""
    packed = pack_documents(_table(spark, data_dir, "documents"), read_tokenizer(), end_id=1)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the labels of a held-out third."""
    docs = _table(spark, data_dir, "documents")
    model = train_quality_model(docs, _table(spark, data_dir, "labels"), learn=_fold(3) != 1)
    scored = score_quality(docs, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product, for every fiftieth vector."""
    return largest_inner_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    use_checkpoint_folder(spark)
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, most_bits=4)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of fixed and learned quality rules."""
    use_checkpoint_folder(spark)
    statistics = materialize(text_statistics(_table(spark, data_dir, "documents")))
    return apply_quality_rules(statistics, learn_rules(statistics, _table(spark, data_dir, "labels")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules let through."""
    return judge_urls(_table(spark, data_dir, "pages"))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document, with checksums of the ids and of the text decoded from them."""
    model = read_piece_model()
    decoded = decode_pieces(segment_texts(_table(spark, data_dir, "documents"), model, n=2), model)
    return decoded.select("doc_id", "rank", "score", "n_pieces", F.crc32("ids").alias("ids_crc32"), F.crc32("text").alias("text_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by dictionaries that have not seen a held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    found = identify_languages(docs, language_dictionaries(docs, learn=_fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
