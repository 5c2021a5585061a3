"""One job per operator over a folder of tables, each a function of (spark, folder).

A job applies its operator to a whole table and returns a digest of what the
operator made: identifiers, positions, sizes and checksums, but no texts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (
    archives,
    chat,
    language_model,
    mixing,
    near_duplicates,
    nearest,
    packing,
    periodic,
    quality_model,
    repetition,
    sharding,
)
from marketframe.session import new_workspace
from marketframe.sources.tables import read_table


LONGEST_RUN = "struct<length: bigint, before: bigint, short: bigint>"


def _remainder(divisor: int) -> Column:
    """A document's CRC-32 modulo ``divisor``, by which documents are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def deduplicated_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled pages written as WARC archives with repeats as revisits, and read back."""
    pages = read_table(spark, folder, "pages")
    records = pages.select(
        F.col("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.encode("html", "UTF-8").alias("payload"),
    )
    path = new_workspace(spark, "archives")
    written_at = dt.datetime.now(dt.timezone.utc)
    archives.write_archives(archives.resolve_revisits(records), path, written_at)
    return archives.read_archives(spark, path).select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place on eight shards, and on nine."""
    documents = read_table(spark, folder, "documents")
    placed = sharding.shard_documents(documents, sharding.grid(8), sharding.grid(9))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, its source's target, the words the mix takes of it, and the
    output shards they go to."""
    documents = read_table(spark, folder, "documents").withColumn("row", F.monotonically_increasing_id())
    sized, spans = mixing.mix_sources(documents, key="row")
    return mixing.taken_words(sized, spans, key="row").select(
        "doc_id", "size", "source_size", "target", "taken", "shards"
    )


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether it is kept."""
    documents = read_table(spark, folder, "documents")
    return repetition.apply_rules(documents, ["doc_id"])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a third of the labelled ones are held out."""
    held_out = _remainder(3) == 1
    scores = quality_model.score_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenised document stands in the packed sequences."""
    pieces = packing.tokenize_and_cut(read_table(spark, folder, "documents"))
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checked).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from nine tenths of the documents."""
    held_out = _remainder(10) == 0
    scores = language_model.score_documents(read_table(spark, folder, "documents"), ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its shingles and its class of near-duplicates."""
    return near_duplicates.similar_components(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest.top_k(embeddings, F.col("vec_id") % 100 == 0, k=10)


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Every document's number of periodic runs, its longest one, and checksums of all
    runs and of the text without their repeats."""
    found = periodic.periodic_runs(documents, ["doc_id"])
    # The greatest length first, then the smallest start and period.
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]).cast(LONGEST_RUN))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Every formatted conversation's turns and learned text, as sizes and checksums."""
    formatted = chat.format_conversations(turns)
    read = formatted.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
