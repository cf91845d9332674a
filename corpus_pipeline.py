"""Turns a raw corpus into packed training sequences, one written table after the other.

``STAGES`` lists the steps. Each takes (spark, docs, sf_dir) and returns the
documents it keeps, with the columns of ``documents``; the last returns packed
pieces. ``run`` writes each step's result to the shared work folder and reads
it back for the next, so that a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import toxicity
from payledger.llm.decontamination import with_leaks
from payledger.llm.jaccard_join import similar_groups
from payledger.llm.packing import pack_documents
from payledger.llm.queries import read
from payledger.llm.substring_dedup import remove_repeats
from payledger.llm.tokens import vocabulary_path
from payledger.session import run_folder


def _wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no name of theirs clashes with a column of a stage."""
    rest = [F.col(f"`{name}`").alias(f"c{at}") for at, name in enumerate(docs.columns) if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*rest) if rest else F.lit(0)).alias("rest"))


def _unwrapped(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return kept.select(*(
        F.col(name if name in ("doc_id", "text") else f"rest.c{at}").alias(name) for at, name in enumerate(docs.columns)
    ))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score 0.7 or more for toxicity; those without text stay."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(_wrapped(docs), toxicity.fit(docs, labels))
    return _unwrapped(scored.where("toxicity < 0.7"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: five-word runs, similarity 0.8 or more.

    It is the row with the smallest doc_id; one without a doc_id stays only
    where no row of its group has one. Of rows with the same doc_id and text
    one stays. Documents without words are in no group and stay.
    """
    keyed = _wrapped(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))  # doc_ids may repeat or be null
    groups = similar_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"), size=5, numerator=80, denominator=100)
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = keyed.select("row_key", "doc_id").distinct().join(groups, "row_key").groupBy("component_id").agg(first.alias("row_key"))
    return _unwrapped(keyed.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave passages of 50 words or more only where they occur first, by doc_id; leave out documents of which nothing stays.

    Documents without words stay. Where there is a column ``n_chars``, it
    follows the shortened texts.
    """
    cleaned = remove_repeats(_wrapped(docs), size=50, keep_first=True)
    found = _unwrapped(cleaned.where("n_removed = 0 or n_removed < n_words"), docs)
    if "n_chars" not in docs.columns:
        return found
    shown = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", shown.cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage; those without text stay."""
    found = with_leaks(_wrapped(docs), read(spark, sf_dir, "benchmark"))
    return _unwrapped(found.where("size(leaks) = 0"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each ended by id 2, with their places in sequences of at most 4,096 ids."""
    return pack_documents(docs, vocabulary_path(), window=4096, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs, folder = read(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
