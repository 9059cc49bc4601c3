"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, sf_dir).  Every stage's result
is written as Parquet and read again as the next one's ``docs``, so a lost
executor repeats work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payweek.llm.language import UNDETERMINED, language_of, learn_languages
from payweek.llm.mixing import mix_sources
from payweek.llm.near_duplicates import near_duplicate_groups
from payweek.llm.packing import pack_documents
from payweek.llm.queries import table
from payweek.llm.secret_scan import redact_secrets
from payweek.scratch import RunTables


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters.

    Without any label there is no model to learn; all texts with a letter stay then too."""
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike("\\p{L}"))
    return docs.where(language_of(F.col("text"), model)["lang_pred"] != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    The list of copies grows with the corpus, so it is never broadcast."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return docs.withColumn("text", redact_secrets(F.col("text"))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target sizes.

    The list of what the mix takes grows with the corpus, so it is never broadcast."""
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("mix_copies"))
    return (docs.join(copies.hint("merge"), "doc_id").withColumn("mix_copies", F.explode(F.sequence(F.lit(1), "mix_copies")))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all words of the mix in training sequences."""
    return pack_documents(docs)


STAGES = [("language", identify_language), ("near duplicates", drop_near_duplicates), ("secrets", hide_secrets),
          ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    tables, docs, before = RunTables(spark, "corpus"), table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = tables.fixed(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before:
            tables.drop(before)
        before = name.replace(" ", "-")
    return docs
