"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps, with
the columns of ``documents``; the last one returns token sequences. :func:`run` writes
every stage's result as Parquet in the shared folder, so a stage that fails can be
run again from the one before it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm import mixing, near_duplicates, packing, quality_model, repetition
from marketframe.llm.tables import keep
from marketframe.sources.tables import read_table

# Tells rows apart, since ids may repeat or be null.
ROW_NUMBER = "_row_number"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short or mostly repeat themselves.

    Null and empty texts are dropped as too short.
    """
    rows = docs.select("text", F.struct("*").alias("row"))
    return repetition.apply_rules(rows, ["row"]).where("kept").select("row.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the labelled ones show to be of low quality.

    Each row is judged by its own text, whatever its id.
    """
    model = quality_model.fit_texts(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_model.text_score(F.col("text"), model) >= 0.5)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, the same whenever its files are read.

    Rows are numbered by file and place, so no text is copied for it. Documents that come
    from no Parquet file are written to one first.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")]
    try:
        placed = docs.select("*", *place)
    except AnalysisException:
        placed = keep(docs, "documents").select("*", *place)
    # A row per file, of which the driver holds a list in any case. A file has fewer than
    # 2**40 rows.
    files = placed.select("_file").distinct()
    files = files.withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long"))
    number = F.shiftleft("_number", 40) + F.col("_place")
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, number.alias(ROW_NUMBER))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near-duplicates.

    Rows are compared by their texts alone, so ids may repeat or be null; null comes last.
    Of rows that repeat an id and its text, one stays.
    """
    numbered = _numbered(docs)
    texts = numbered.select(F.col(ROW_NUMBER).alias("doc_id"), "text")
    classes = near_duplicates.similar_components(texts).select(F.col("doc_id").alias(ROW_NUMBER), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_NUMBER)
    # Texts without words are in no class with others and repeat only under the same id.
    has_words = F.coalesce(F.col("text").rlike(mixing.WORD_PATTERN), F.lit(False))
    first = (
        numbered.select(ROW_NUMBER, "doc_id", F.when(~has_words, F.struct("doc_id", "text")).alias("blank"))
        .join(classes, ROW_NUMBER)
        .groupBy(F.when(F.col("blank").isNull(), F.col("component_id")), "blank")
        .agg(F.min(order).alias("first"))
    )
    kept = first.select(F.col("first")[ROW_NUMBER].alias(ROW_NUMBER))
    return numbered.join(kept, ROW_NUMBER, "left_semi").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents of each source to its target: whole ones go, stay or repeat."""
    numbered = _numbered(docs)
    copies = mixing.whole_copies(*mixing.mix_sources(numbered, key=ROW_NUMBER), key=ROW_NUMBER)
    turns = copies.select(ROW_NUMBER, F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return numbered.join(turns, ROW_NUMBER).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of the documents, with its place in a sequence."""
    return packing.pack(packing.tokenize_and_cut(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicate removal", near_duplicate_removal),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
