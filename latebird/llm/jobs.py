"""Jobs that run each corpus operator on its table in a data directory, with production settings."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from latebird.llm.decontamination import flag_contamination
from latebird.llm.embedding_dedup import near_duplicate_vectors
from latebird.llm.jaccard_join import jaccard_join
from latebird.llm.main_text import extract_main_text
from latebird.llm.packing import chunk_documents, pack_pieces
from latebird.llm.quality import QualityModel, fit_quality_model, score_quality
from latebird.llm.substring_dedup import remove_repeats
from latebird.llm.surrogates import replace_personal_data
from latebird.llm.tables import read_corpus_table, tokenizer_path
from latebird.llm.token_counts import UnigramModel, count_tokens, read_piece_scores
from latebird.llm.warc import read_archive, read_captures, write_archive
from latebird.runtime import new_scratch_path

MIN_QUALITY = 0.7
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SECRET_ENV_VAR = "LATEBIRD_SURROGATE_SECRET"

_log = logging.getLogger(__name__)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items that each document contains, even with some words changed."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, items)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 1024-token training sequences as the search can find."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum replacing its token ids."""
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = chunk_documents(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as indexed WARC files, then read back each record joined to its capture."""
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    captures = read_captures(spark, archive_dir).select(
        "page_id", "url_key", "date", "position"
    )
    # Use a sort-merge join: both sides derive from a tiny manifest, so Spark underestimates them.
    return records.join(captures.hint("merge"), "page_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(docs, width=5, threshold=0.75, count_links=False)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and hash the remaining text."""
    cleaned = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 75% of the documents and score all of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the classifier on the quality labels in ``data_dir``, excluding the 25% holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens in each document's most likely segmentation under a 32,000-piece vocabulary."""
    model = UnigramModel.of(
        read_piece_scores(tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), model)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and secrets in every document with consistent, realistic surrogates."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        docs, get_surrogate_secret(), count_column="n_replaced"
    )


def get_surrogate_secret() -> str:
    """Read the secret from the environment, or warn and return a fixed one meant for trial runs."""
    if secret := os.environ.get(SECRET_ENV_VAR):
        return secret
    _log.warning(
        "%s is not set, so anyone can test guesses against surrogates", SECRET_ENV_VAR
    )
    return "trial run"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page, without menus, adverts and other boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))
