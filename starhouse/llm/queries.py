"""The text operators applied to whole tables: one function of (spark, source_dir) each.

Tables lie in ``source_dir`` as ``<name>.parquet``.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names, and reach the tasks by content.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import bpe, chat, decontamination, exact_dedup, importance, language, lm_scoring, near_dedup, surrogates, token_counts, token_files, toxicity
from starhouse.session import scratch_dir

#: Share of shingles, in percent, from which texts are near duplicates.
SIMILAR_PERCENT = 80
#: Number of tokens that fit into a model's context.
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold number for an id: the CRC-32 of its decimal digits, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and read back what the formatted texts and their loss masks hold."""
    rows = chat.format_conversations(chat.conversation_messages(conversations))
    rows = rows.select(F.col("tree").alias("conv_id"), "formatted", "loss_mask")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(chat.read_back, schema)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document that stays for each text, compared without white space."""
    found = exact_dedup.exact_duplicates(read_table(spark, source_dir, "documents"))
    kept = F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", kept, "text_sha256")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more each document resembles those labelled as good than the rest."""
    good = read_table(spark, source_dir, "labels").where("quality = 1")
    scores = lm_scoring.cross_entropy_difference(read_table(spark, source_dir, "documents"), good)
    return scores.withColumnRenamed("id", "doc_id")


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and describe what these hold."""
    path = scratch_dir(spark, "tokens")
    definition = tokenizer_definition("byte_bpe_50k.json")
    token_files.write_tokens(read_table(spark, source_dir, "documents"), path, definition, end_id=0)
    rows = token_files.read_tokens(spark, path)
    return rows.select(
        F.col("id").alias("doc_id"), "start", F.size("ids").cast("long").alias("n_tokens"), token_files.ids_crc32("ids").alias("ids_crc32")
    )


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sizes and digests of the ids of every document and of the texts that they decode to."""
    docs = read_table(spark, source_dir, "documents")
    rows = bpe.encode_texts(docs, tokenizer_definition("word_bpe_49k.json"), decode=True)
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimal.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out of training."""
    docs, held_out = read_table(spark, source_dir, "documents"), F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = language.train_languages(docs.where(~held_out))
    rows = model.label(docs).withColumnRenamed("id", "doc_id")
    return rows.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def pseudonymised_documents(spark: SparkSession, source_dir: str, key: bytes = b"replace this key") -> DataFrame:
    """Every document with surrogates for personal data, and where they stand."""
    rows = surrogates.replace_entities(read_table(spark, source_dir, "documents"), key)
    return rows.withColumnRenamed("id", "doc_id")


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """The model learnt from two thirds of the labels."""
    learnt = F.coalesce(fold("doc_id", 3) != 1, F.lit(False))
    return toxicity.train_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels").where(learnt))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document; a third of the labels is held out of training."""
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    score = toxicity_model(spark, source_dir).score(F.col("text")).alias("score")
    rows = read_table(spark, source_dir, "documents").select("doc_id", held_out, score)
    return rows.withColumn("predicted", (F.col("score") >= toxicity.REJECT_FROM).cast("int"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the alignment score."""
    items = read_table(spark, source_dir, "benchmark")
    found = decontamination.contaminated(read_table(spark, source_dir, "documents"), items)
    return found.select(F.col("id").alias("doc_id"), F.col("item").cast("string").alias("benchmark_item"), "score")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates of every document, on shingles of four words."""
    docs = read_table(spark, source_dir, "documents")
    found = near_dedup.near_duplicates(docs, words=4, percent=SIMILAR_PERCENT)
    kept = F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), kept)


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tenth of the documents that is drawn because it resembles the benchmark texts."""
    drawn = importance.resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), percent=10)
    return drawn.withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a model's context."""
    docs = read_table(spark, source_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_definition("byte_bpe_50k.json"))
    return counts.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
