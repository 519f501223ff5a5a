"""Named queries over a folder of tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.llm import (chat, infilling, language, line_dedup, line_quality, mixing, packing, passage_dedup, resampling, simhash, surrogates, topk,
                          vector_dedup, vectors)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_ranks() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group, to keep one text of each group."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), bpe_ranks())
    return pieces.select("doc_id", "start", F.expr("octet_length(token_ids) div 4").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-line passages that occur earlier, with its number of lines before and removed."""
    cut = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return cut.select("row.doc_id", "row.text", "n_lines", "n_removed")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out to measure the model."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = line_quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), line_quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out to measure the model."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the training mixture: small sources are read up to four times, the largest one once."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"), repeat_limit=4.0)
    return mixed.select("row.doc_id", "row.source", "tokens", "epoch", "place")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data; the key comes from PSEUDONYM_KEY, or is drawn for this run."""
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    replaced = surrogates.replace_personal_data(_table(spark, data_dir, "documents"), key)
    return replaced.select("row.doc_id", "row.text", "n_replaced")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier document repeats in passages of fifty words, and a digest of the rest."""
    cut = passage_dedup.drop_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors that score highest against every fiftieth vector, components counted in 256ths."""
    scaled = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = F.when(vectors.is_finite(F.col("embedding")), scaled).alias("vector")
    found = topk.top_inner_products(_table(spark, data_dir, "embeddings").select("vec_id", usable), F.col("vec_id") % 50 == 0, 5, "vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding, to keep one vector of each group."""
    found = vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), id_col="vec_id", vector_col="embedding")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What a reader gets back from the training examples of each conversation: its turns, and the text that is learnt."""
    examples = chat.reply_examples(turns)
    read = examples.select("conversation", "n_turns", F.length("text").alias("chars"), chat.trained_text().alias("reply"),
                           F.when(F.col("whole"), F.col("text")).alias("whole"))
    read = read.groupBy("conversation").agg(F.sum("chars").alias("formatted_chars"), F.max("whole").alias("whole"),
                                            F.array_sort(F.collect_list(F.struct("n_turns", "reply"))).alias("replies"))
    read = read.select("conversation", "formatted_chars", chat.read_turns(F.col("whole")).alias("turns"),
                       F.array_join("replies.reply", "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the twentieth of the documents drawn by that."""
    scores = resampling.target_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return scores.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document's fill-in-the-middle example, with digests of the example and of the text restored from it."""
    examples = infilling.fill_in_middle(_table(spark, data_dir, "documents"))
    restored = infilling.restore_text(F.col("row.text"), F.col("form"))
    return examples.select("row.doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2("row.text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
