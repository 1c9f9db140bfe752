"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.llm import byte_bpe, chunk_dedup, credentials, fill_in_middle, language_id, mixing, order_minhash, packing, vector_codes, vector_links, vector_search, warc
from tillsift.llm.shared import stored, table, work_path


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, by the checksum of their id, is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embedding vectors by cosine 0.95."""
    return vector_links.similar_vectors(table(spark, data_dir, "embeddings", "vec_id", "embedding"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the part that is not held out."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = language_id.fit(docs.filter(~held_out()).select("text", "lang"))
    return language_id.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 2048."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents", "doc_id", "text"), tokenizer_file())
    checked = stored(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), "pieces")
    return packing.place(checked).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, spans and a digest of the strong spans."""
    found = credentials.find_credentials(table(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.concat("strong", "linked"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(credentials.span_list(F.col("strong")), 256).alias("base_sha256"),
        credentials.span_list(every).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return order_minhash.near_duplicates(table(spark, data_dir, "documents", "doc_id", "text"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return vector_search.nearest(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages after a round trip through WARC archives."""
    files = warc.write_archives(table(spark, data_dir, "pages", "page_id", "url", "html"), work_path(spark, "warc"))
    number = lambda column: F.regexp_extract(column, r"urn:page:(-?\d+)", 1).cast("long")
    return warc.read_archives(spark, files).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", number("refers_to")).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share."""
    return chunk_dedup.repeated_passages(table(spark, data_dir, "documents", "doc_id", "text"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mix of sources takes from each document."""
    return mixing.mix(table(spark, data_dir, "documents", "doc_id", "text", "source"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four codebook entries, with what the code loses and a digest of the codebooks."""
    vectors = table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    books = vector_codes.fit(vectors)
    digest = sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    codes = vector_codes.with_label_errors(vector_codes.encode(vectors, books))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def middle_last_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, and a check that the text can be rebuilt."""
    found = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level token ids, and what they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, data_dir, "documents", "doc_id", "text"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
