"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. The stages before
the last return the rows of `docs` they keep, with all their columns. run()
writes each stage's rows to the shared checkpoint folder and reads them again, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowpair.llm.decontamination import with_leaks
from rowpair.llm.language_id import identify_language, train_prototypes
from rowpair.llm.near_duplicates import link_near_duplicates
from rowpair.llm.packing import pack_documents
from rowpair.llm.queries import table
from rowpair.llm.storage import checkpoint_folder
from rowpair.llm.toxicity import score_toxicity, train
from rowpair.operators.joins import join_unique

# The score that a long text needs. Texts of random letters score about 0.05 at any length, ordinary ones
# from 0.1 (a few letters) to 0.7 (a page), so a text of HALF_LENGTH characters needs half of it.
LEAST_LIKENESS = 0.1
HALF_LENGTH = 200


def _with_document(docs: DataFrame) -> DataFrame:
    """Each row whole in the column `document`, so that no column of `docs` can clash with an operator's."""
    return docs.select("text", F.struct("*").alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that resemble no language of the labelled ones.

    The shorter a text, the less it can resemble any language, so the likeness it needs rises
    with its length. All texts with a letter stay if no document has a language.
    """
    prototypes = train_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = F.col("score") * (F.length("text") + HALF_LENGTH) >= LEAST_LIKENESS * F.length("text")
    return identify_language(_with_document(docs), prototypes).where((F.col("lang_pred") != "und") & known).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier calls toxic."""
    model = train(docs, table(spark, tables_dir, "labels"))
    return score_toxicity(_with_document(docs), model).where("predicted = 0").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, with the smallest doc_id.

    A document is known by its id and text, so an id that several texts share is safe;
    of rows that repeat both, one stays, also if they are null.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.struct("*").alias("document"))
    groups = link_near_duplicates(keyed, keep=["text_key"])
    firsts = groups.where("group_id is not null").groupBy("group_id").agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("n"))
    dropped = (
        join_unique(groups, firsts.where("n > 1"), "group_id").where("not (first.doc_id <=> doc_id and first.text_key <=> text_key)")
        .select("doc_id", "text_key", F.lit(None).cast(keyed.schema["document"].dataType).alias("document"), F.lit(True).alias("dropped"))
    )
    # One aggregation drops these and merges repeated rows, so the documents are shuffled once.
    rows = keyed.select("doc_id", "text_key", "document", F.lit(False).alias("dropped")).union(dropped)
    kept = rows.groupBy("doc_id", "text_key").agg(F.first("document", ignorenulls=True).alias("document"), F.max("dropped").alias("dropped"))
    return kept.where("not dropped").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return with_leaks(_with_document(docs), table(spark, tables_dir, "benchmark")).where(F.size("leaks") == 0).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
