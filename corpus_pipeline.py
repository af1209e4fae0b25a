"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data folder) and returns what it keeps, with the
columns of ``documents``; the last returns the packed pieces. ``run`` writes each
stage's result into the shared work folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import NO_LANGUAGE, language, train_language
from quarry.llm.mixing import mixed
from quarry.llm.packing import pack_documents
from quarry.llm.quality import quality_score, train_quality
from quarry.llm.queries import VOCABULARY
from quarry.llm.scratch import written
from quarry.llm.simhash import without_near_duplicates
from quarry.llm.tokens import tokenizer_file
from quarry.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good.

    A null text is judged as an empty one. Without labels of both kinds nothing
    can be learnt, and all documents share the verdict of the one kind (good, if none).
    """
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.select(*COLUMNS).where(quality_score(model, F.col("text")) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a recognisable language, and fill in missing languages.

    Dropped are texts without a letter and those whose best language has a
    probability below a half. Without any labelled text nothing can be judged
    but the letters.
    """
    model = train_language(docs)
    found = docs.select(*COLUMNS, language(model, F.col("text")).alias("found"))
    known = (F.col("found.lang") != NO_LANGUAGE) & (F.col("found.score") >= 0.5) if model else \
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    lang = F.coalesce(F.col("lang"), F.when(F.col("found.lang") != NO_LANGUAGE, F.col("found.lang")))
    return found.where(known).withColumn("lang", lang).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the least id, of every component of near-duplicates.

    A repeated row, equal in id and text, stays once. A row without an id stays
    only where no row of its component has one.
    """
    return without_near_duplicates(docs.select(*COLUMNS), shingle=3, budget=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until the sources reach their target weights.

    Documents without a source form a source of their own, the last one.
    """
    taken = mixed(docs.select(*COLUMNS)).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048; a null text has the end id alone."""
    return pack_documents(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
