"""Run the corpus operators with their production settings on a directory of `<table>.parquet` tables.

The tables are `documents (doc_id, text, ...)`, `labels (doc_id, toxic)`, `pages (page_id, url, html)`
and `embeddings (vec_id, embedding)`. Vocabularies are loaded from `TOKENIZER_DIR` by default.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from chronomart.llm import revisits
from chronomart.llm.fuzzy_lines import dedup_lines
from chronomart.llm.grid_join import GridJoin
from chronomart.llm.hash_index import find_exact_duplicates
from chronomart.llm.licenses import scan_licenses
from chronomart.llm.minmax_hash import MinMaxHash, near_duplicates
from chronomart.llm.packing import pack
from chronomart.llm.piece_transducer import encode_pieces
from chronomart.llm.secret_scan import (
    RULES,
    format_spans,
    fit_scanner,
    expand_spans_to_keywords,
)
from chronomart.llm.toxicity import ToxicityModel, fit_toxicity
from chronomart.sources.scratch import scratch_folder

END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _get_vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    """Flag a deterministic 20% holdout set of documents, whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 2048-token sequences and add a checksum of each piece's ids."""
    pieces = pack(
        docs, _get_vocabulary_path("word_bpe_49k.json", tokenizer_dir), END_OF_DOCUMENT
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "dice", "licenses"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_toxicity_model(spark, data_dir).score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the full matches, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    scanned_docs = (
        fit_scanner(docs)
        .scan(docs)
        .withColumn("secrets", expand_spans_to_keywords(col("secrets")))
    )
    return scanned_docs.select(
        "doc_id",
        *(size(filter_secrets(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_secrets(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a similarity of at least 80%."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), MinMaxHash(shingle_words=4)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(
        docs, _get_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) as n_tokens", "ids", "lossless"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with scratch_folder(spark) as folder:
        revisits.write_deduplicated(
            revisits.pages_to_captures(read_table(spark, data_dir, "pages"), now),
            folder,
        )
        records = revisits.resolve_revisits(spark, folder)
    return records.selectExpr(
        "capture_id as page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster, using a cosine similarity of at least 0.9."""
    return GridJoin().near_duplicates(read_table(spark, data_dir, "embeddings"))
