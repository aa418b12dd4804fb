"""The corpus jobs over Parquet tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowpair.llm.chat import render_conversations
from rowpair.llm.decontamination import with_leaks
from rowpair.llm.fingerprints import link_fingerprints
from rowpair.llm.language_id import identify_language, train_prototypes
from rowpair.llm.language_model_scores import score_against_target
from rowpair.llm.licences import scan_licences
from rowpair.llm.near_duplicates import link_near_duplicates
from rowpair.llm.neighbours import nearest
from rowpair.llm.packing import pack_documents
from rowpair.llm.phrases import mine_phrases
from rowpair.llm.toxicity import score_toxicity, train
from rowpair.llm.url_filter import judge_urls
from rowpair.llm.whitening import whiten

# Known sites: which parts of them are wanted. The longest rule that fits decides.
SITE_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]

TRUSTED_SOURCE = "src1"  # what the corpus should read like


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id, to hold rows out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest doc_id of its group of near duplicates."""
    return link_near_duplicates(table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences, with a checksum of its tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), special_tokens=True).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned without the third of them that is held out."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = train(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold, whole, with few edits: one row for each document and item."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def trusted_source_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cross-entropy difference between the documents of a trusted source and all documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (F.col("source") == TRUSTED_SOURCE).alias("is_target"))
    return score_against_target(docs, "is_target")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest(table(spark, tables_dir, "embeddings").withColumn("is_query", F.col("vec_id") % 20 == 0), "is_query", k=20)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licences(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is wanted, by rule or by likeness to URLs that rules have judged."""
    return judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned without the fifth of them that is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    prototypes = train_prototypes(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rendered_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maximal conversations, rendered for training."""
    return render_conversations(table(spark, tables_dir, "conversations"))


def documents_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash and the smallest doc_id of its group of close fingerprints."""
    return link_fingerprints(table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading components of every embedding, whitened. A deviation beyond 64 bits is null."""
    found = whiten(table(spark, tables_dir, "embeddings"), components=8)
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(table(spark, tables_dir, "documents"))
