"""Ready-made jobs over a folder of Parquet tables, each ``(spark, data_dir) -> DataFrame``.

They apply the operators of this package to whole tables and reduce texts and
files to counts and digests, so that results are small and easy to compare.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.chat import format_conversations, read_back
from skyledger.llm.decontaminate import match_passages
from skyledger.llm.embeddings import near_vectors
from skyledger.llm.language import fold, identify, train
from skyledger.llm.lexical import search_documents
from skyledger.llm.maxent import score_texts
from skyledger.llm.merkle import digest, prove
from skyledger.llm.minhash import near_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.sharding import assign_shards, shard_of
from skyledger.llm.surrogates import pseudonymise
from skyledger.llm.warc import plan_records, read_warc, write_warc
from skyledger.session import work_dir

#: Makes the surrogates of these jobs repeatable. A key that is kept secret keeps others from recomputing them.
SURROGATE_KEY = "skyledger"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words stand in passages of ten words that a benchmark item also holds, and which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = match_passages(docs, _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("matched_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("matched_items").cast("long").alias("n_items"),
        _sha256(F.array_join("matched_items", ",")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, equal payloads once, and report each record as read back."""
    path = work_dir(spark, "warc")
    write_warc(plan_records(_table(spark, data_dir, "pages")), path)
    return read_warc(spark, path, keep_payload=False).where("last").select(
        F.col("record_id").cast("long").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into windows of 1024, one row per piece."""
    return pack_documents(_table(spark, data_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back: the turns, and the text under the loss."""
    read = read_back(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(lines).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        _sha256(F.col("loss_text")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group of documents that share four fifths of their four-word shingles with it, directly or over others."""
    found = near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model that learns from four of five folds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    model = train(docs.where(fold(F.col("doc_id")) != 0))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), SURROGATE_KEY)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its links to vectors of the same label with a cosine of 0.98 or more, and the group they form."""
    found = near_vectors(_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a language model that learns from four of five folds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False))
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it stands in strings of 50 bytes that an earlier document also holds."""
    found = remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by the words they share."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 equal shards, and the shard it would have among 17."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    sharded = assign_shards(docs, "doc_id", [1.0] * 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), shard_of(F.col("doc_id"), [1.0] * 17).alias("grown_shard"))


def sealed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seal all documents, by language, then lower-case one text in three and see whether its proof still leads to the root."""
    docs = _table(spark, data_dir, "documents")
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 0, changed).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    proofs = prove(docs, "doc_id", "lang", digest(*fields, F.col("text")), digest(*fields, tampered))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
