"""The training-data jobs over a folder of tables: each reads whole tables, runs one operator and digests its output."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import quality, toxicity
from payledger.llm.chat_format import escaper, format_conversations, read_turns
from payledger.llm.decontamination import with_leaks
from payledger.llm.jaccard_join import similar_groups
from payledger.llm.license_scan import with_licenses
from payledger.llm.neighbours import nearest
from payledger.llm.packing import pack_documents
from payledger.llm.ranked_search import rank_documents
from payledger.llm.sharding import shard_documents
from payledger.llm.substring_dedup import remove_repeats
from payledger.llm.token_files import read_token_files, write_token_files
from payledger.llm.tokens import vocabulary_path
from payledger.session import run_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder, with the columns that its files have."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids, each ended by id 1, to compact files; report what the files hold."""
    path = f"{run_folder(spark, 'token-files')}/tokens"
    write_token_files(read(spark, tables_dir, "documents"), path, vocabulary_path(), end_id=1)
    return read_token_files(spark, path, digest=True)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document's token ids, each ended by id 2, into sequences of at most 4,096 ids."""
    docs = read(spark, tables_dir, "documents")
    return pack_documents(docs, vocabulary_path(), window=4096, end_id=2, ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take every passage of 35 words or more that occurs in several places out of all documents; digest what stays."""
    cleaned = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"), size=35)
    words = F.regexp_replace(F.trim(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", "     ")), " +", " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, with labels learned outside the held-out third."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, with labels learned outside the held-out third."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    score = quality.fit(docs, labels).score()
    return quality.with_statistics(docs).select(
        "doc_id", _held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training, then read turns and learned text back from the output and digest them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = escaper()[1]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                said = read_turns(text)
                learned = "".join(plain(text[span["start"]:span["end"]]) for span in row["spans"])
                whole = "".join(f"{role}\n{words}\n" for role, words in said)
                rows.append((row["conv_id"], len(said), sha256(whole.encode()).hexdigest(), len(learned),
                             sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return format_conversations(turns).mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of equally many rows, documents of the same text together."""
    return shard_documents(read(spark, tables_dir, "documents"), shards=16)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of four-word runs have a Jaccard similarity of 0.85 or more."""
    return similar_groups(read(spark, tables_dir, "documents"), size=4, numerator=85, denominator=100)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document: its item, place and number of edits."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return with_leaks(docs, read(spark, tables_dir, "benchmark")).select("doc_id", F.inline("leaks"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence phrases and notices in every document: how many phrases, where, and all labels."""
    found = with_licenses(read(spark, tables_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda one: one["phrase"])
    starts = F.transform(phrases, lambda one: one["start"])
    labels = lambda some: F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda one: one["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda one: one["share"])), F.lit(0.0)).alias("score"),
    )


def documents_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=10)
