"""Predefined queries that run each corpus operator on its standard table with production settings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bpe
from logloom.llm.captures import assemble_captures
from logloom.llm.chat import ChatTemplate, expand_replies, masked_text
from logloom.llm.language import train_language_model
from logloom.llm.licences import scan_licences
from logloom.llm.neighbours import VectorIndex
from logloom.llm.packing import pack, tokenise_and_chunk
from logloom.llm.quality import learn_quality_rules
from logloom.llm.sharding import assign_shards
from logloom.llm.simhash import near_duplicate_classes
from logloom.llm.tables import read_corpus_table
from logloom.llm.vocabularies import read_vocabulary
from logloom.llm.warc import extract_page_id, read_records, write_archives
from logloom.llm.workers import utf8_bytes
from logloom.storage import scratch_path

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
SEQUENCE_LENGTH, END_ID = 2048, 0
NUM_SHARDS = 16
NUM_NEIGHBOURS = 20


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    documents = read_corpus_table(spark, data_dir, "documents")
    clusters = near_duplicate_classes(documents, SHINGLE_WORDS, MAX_DISTANCE)
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences in each document, matching the full text, a paragraph or a line."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    vocabulary = bpe.ByteVocabulary.from_rank_file(
        read_vocabulary("byte_bpe_50k.tiktoken")
    )
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "ids")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts in the same shard."""
    text = utf8_bytes("text")
    document_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(document_sizes, NUM_SHARDS, group="text_hash").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its result under the base and learned quality rules."""
    documents = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(documents, read_corpus_table(spark, data_dir, "labels"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rules.judge(documents.select("doc_id", "text")).select(
        "doc_id",
        *(f"statistics.{name}" for name in count_fields),
        "base_failed",
        "kept",
        "rule",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    return index.search(
        queries, NUM_NEIGHBOURS, effort=index.calibrate(queries, NUM_NEIGHBOURS)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with duplicate payloads as revisits, then read back and summarise each capture."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        captured_at=datetime.now(UTC),
    )
    page_id = F.when(
        F.col("record_type") == "metadata",
        extract_page_id(F.col("payload")).cast("long"),
    )
    link_columns = ("record_type", "record_id", "concurrent_to", "refers_to")
    payload_columns = ("payload_bytes", "payload_digest", page_id.alias("page_id"))
    records = read_records(spark, archive_dir).select(*link_columns, *payload_columns)
    full_response = F.coalesce("original.response", "response")
    return assemble_captures(records).select(
        F.get("metadata.page_id", 0).alias("page_id"),
        full_response["payload_bytes"].alias("payload_bytes"),
        full_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        F.get("original.metadata.page_id", 0).alias("refers_to"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples, then hash their parsed turns and loss target text."""
    template = ChatTemplate()
    examples = expand_replies(turns, template, keep_unanswered=True)
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_complete"), template.parse(F.col("formatted")))
    )
    turn_strings = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    example_summaries = parsed.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("turns_read"),
        F.sha2(F.array_join(turn_strings, ""), 256).alias("turns_sha256"),
        F.struct("n_turns", masked_text(template).alias("text")).alias("loss"),
        F.length("formatted").alias("chars"),
    )
    conversations = example_summaries.groupBy("conv_id").agg(
        F.max("turns_read").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("loss"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's training sequence and offset, with a checksum of its token ids."""
    chunks = training_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack(chunks.drop("ids"), SEQUENCE_LENGTH)


def training_pieces(documents: DataFrame, memo_bytes: int | None = None) -> DataFrame:
    """Tokenise documents into chunks of at most ``SEQUENCE_LENGTH`` tokens, each with a checksum."""
    tokenizer = read_vocabulary("word_bpe_49k.json")
    chunks = tokenise_and_chunk(
        documents,
        tokenizer,
        SEQUENCE_LENGTH,
        END_ID,
        drops_white_space=True,
        memo_bytes=memo_bytes,
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))
