"""Queries that run each operator with its default settings on a full table from a source folder."""

from pyspark.sql import DataFrame, SparkSession

from popatlas.llm.bpe import round_trip_texts
from popatlas.llm.chat import format_chats
from popatlas.llm.embeddings import group_similar_embeddings
from popatlas.llm.extraction import extract_main_text, fit_block_classifier
from popatlas.llm.licenses import read_license_folder, scan_licenses
from popatlas.llm.packing import pack_documents
from popatlas.llm.quality import BASE_METRICS, assess_quality
from popatlas.llm.repeats import remove_duplicate_substrings
from popatlas.llm.simhash import group_by_simhash
from popatlas.llm.subwords import SubwordModel
from popatlas.llm.toxicity import fit_toxicity_model, score_toxicity

RANK_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Selects the 20% holdout set, whose labels are never used for training.
HOLDOUT_CONDITION = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, source: str) -> SubwordModel:
    """Train on the documents that appear in the source's ``labels`` table, excluding the holdout set."""
    return fit_toxicity_model(
        docs,
        read_corpus_table(docs.sparkSession, source, "labels").filter(
            f"NOT {HOLDOUT_CONDITION}"
        ),
    )


def document_licenses(
    spark: SparkSession, source: str, *, license_folder: str | None = None
) -> DataFrame:
    """Return the licence that each document matches in full, and the licence notices it contains.

    If ``license_folder`` is given, its ``<identifier>.txt`` files replace the built-in catalogue.
    """
    catalogue = read_license_folder(spark, license_folder) if license_folder else None
    return scan_licenses(read_corpus_table(spark, source, "documents"), catalogue)


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group each label's vectors by cosine similarity of at least 0.98, and mark each group's lowest id as kept."""
    groups = group_similar_embeddings(read_corpus_table(spark, source, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_corpus_table(spark, source, "pages")
    articles = extract_main_text(pages, fit_block_classifier(pages))
    return articles.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, and report statistics for each document."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, source, "documents")
    ).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "aggregate(removed_spans, 0L, (so_far, span) -> so_far + span.stop - span.start) AS n_removed",
        "CAST(size(removed_spans) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_round_trip(
    spark: SparkSession, source: str, *, rank_file: str = RANK_FILE
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and of the decoded bytes."""
    return round_trip_texts(
        read_corpus_table(spark, source, "documents"), rank_file
    ).selectExpr(
        "doc_id",
        "length(token_bytes) DIV 4 AS n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity, and flag those in the holdout set."""
    docs = read_corpus_table(spark, source, "documents")
    scored = score_toxicity(docs, train_toxicity_model(docs, source))
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def chat_texts(spark: SparkSession, source: str) -> DataFrame:
    """Render conversations as text, dropping any that is a prefix or duplicate of another."""
    return format_chats(read_corpus_table(spark, source, "conversations"))


def simhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of 4-word shingles differ in at most 4 bits."""
    return group_by_simhash(read_corpus_table(spark, source, "documents"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics for each document, and score it by the weighted votes of the quality rules."""
    scored = assess_quality(
        read_corpus_table(spark, source, "documents"), keep=["doc_id"]
    )
    return scored.select("doc_id", *BASE_METRICS, "base_failed", "kept", "quality")


def packed_pieces(
    spark: SparkSession, source: str, *, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and report each piece's position and checksum."""
    packed = pack_documents(
        read_corpus_table(spark, source, "documents"), tokenizer_file, EOS_TOKEN_ID
    )
    return add_checksums(packed).drop("token_bytes")


def add_checksums(packed: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that readers can verify their token ids."""
    position_columns = "doc_tokens", "sequence_id", "offset"
    return packed.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_bytes) AS ids_crc32",
        *position_columns,
        "token_bytes",
    )
