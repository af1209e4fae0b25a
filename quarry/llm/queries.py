"""The operators of this package applied to the tables of a data folder.

Every function takes a session and the folder, and reads ``documents``,
``labels``, ``embeddings`` or ``pages`` whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import language, train_language
from quarry.llm.mixing import mixed_sizes
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.packing import pack_documents
from quarry.llm.phrases import collocations
from quarry.llm.quality import in_learning_part, quality_score, train_quality
from quarry.llm.sharding import hilbert_shards
from quarry.llm.simhash import near_duplicates
from quarry.llm.tokenfiles import read_tokens, write_tokens
from quarry.llm.tokens import tokenizer_file
from quarry.llm.topk import top_products
from quarry.llm.toxicity import is_learnt_from, toxicity_score, train_toxicity
from quarry.llm.urls import filter_urls
from quarry.llm.whitening import whitened_vectors
from quarry.session import work_dir
from quarry.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"

# Hosts and path starts to block or allow.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every 50th embedding with all others."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", (~in_learning_part(F.col("doc_id"))).alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, budget=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times all words takes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mixed_sizes(docs, weights=(5, 2, 1), total_share=1.5, most_rate=2.0) \
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def close_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings found for every 50th embedding, by cosine."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", (~in_learning_part(F.col("doc_id"))).alias("held_out"),
                        language(train_language(docs), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from compact token files."""
    path = work_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file(VOCABULARY))
    return read_tokens(spark, path).select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                                           F.crc32("ids").alias("ids_crc32"))


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts along a Hilbert curve of language, source and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return hilbert_shards(slim, ["lang", "source", "size"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page's address, with the rule that decided, if any."""
    return filter_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), URL_RULES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", (~is_learnt_from(F.col("doc_id"))).alias("held_out"),
                        toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words keep together most."""
    return collocations(read_table(spark, data_dir, "documents", ["lang", "text"]), least=10, most=2000, hidden=50)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"), most=32)
