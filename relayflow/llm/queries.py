"""The operators of this package over a folder of tables, one query each.

Every query takes ``(spark, data_dir)`` with ``data_dir`` holding the tables as
``<name>.parquet`` and covers all rows and whole texts.  Tokenizer files are read
from the folder in ``TOKENIZER_DIR`` unless ``tokenizer`` names one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayflow.llm import (
    bpe, chat, divergence, exact, filter_audit, fingerprints, id_files, language_model, mixing, pseudonyms, repeats, similarity, toxicity,
)
from relayflow.session import new_output_dir, work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    work_dir(spark)  # operators checkpoint there
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_decode(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = tokenizer or default_tokenizer()
    done = bpe.encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return done.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    mixed = mixing.mix(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similarity.link_similar(table(spark, data_dir, "documents"), words=3, threshold=0.9)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike a document's fingerprint is to that of its half-replaced text and of the next document."""
    pairs = fingerprints.with_next(table(spark, data_dir, "documents")).withColumn(
        "edited", fingerprints.splice(F.col("text"), F.col("next_text")))
    done = pairs.withColumn("edited_fingerprint", fingerprints.fingerprint_column("edited"))
    return done.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def token_id_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None, out_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents' token ids as binary shards and report what the files hold."""
    folder = out_dir or new_output_dir(spark, "token-ids")
    docs = table(spark, data_dir, "documents")
    id_files.write_ids(docs, folder, tokenizer or default_tokenizer(), end_id)
    return id_files.read_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, data_dir: str, index_table: str | None = None) -> DataFrame:
    """Which document stays of each text, after adding all documents to a digest index."""
    name = index_table or new_output_dir(spark, "digests").rsplit("/", 1)[1].replace("-", "_")
    marks = exact.mark_copies(table(spark, data_dir, "documents"), exact.DigestIndex(spark, name))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))
    return marks.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from three quarters of the labels."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit(toxicity.learnable(docs, table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", F.coalesce(toxicity.held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         toxicity.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chat text for each logged conversation that is not the beginning of another."""
    return chat.render(table(spark, data_dir, "conversations"))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "relayflow") -> DataFrame:
    """All documents with personal values replaced by pseudonyms under ``key``."""
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents").select("doc_id", "text"), key)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10-probability of every document under a model that has not seen one in seven of them."""
    scores = language_model.score(table(spark, data_dir, "documents"), "crc32(cast(doc_id as string)) % 7 <> 2")
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
                         "n_bytes", "total_bits_per_byte")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they can run."""
    return filter_audit.audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of twenty words or more that occur earlier."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents"), words=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each one off."""
    return divergence.audit_sources(table(spark, data_dir, "documents"), min_documents=30)
