"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory. All stages except the
last preserve the input columns. The first stage drops null and empty texts, and the third removes duplicate
rows. See each operator's docstring for how it handles such edge cases when run on its own.
"""

from pyspark.sql import DataFrame, SparkSession

from popatlas.llm.columns import quoted, unwrap_columns, wrap_columns
from popatlas.llm.packing import pack_documents
from popatlas.llm.quality import drop_low_quality
from popatlas.llm.queries import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER,
    read_corpus_table,
    train_toxicity_model,
    add_checksums,
)
from popatlas.llm.repeats import remove_duplicate_substrings
from popatlas.llm.scratch import materialise
from popatlas.llm.simhash import drop_near_duplicates
from popatlas.llm.toxicity import drop_toxic


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality check or are likely to be junk."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings and recompute ``n_chars``. No rows are dropped; null texts become empty."""
    deduped_df = remove_duplicate_substrings(wrap_columns(docs, "doc_id", "text"))
    updated_df = unwrap_columns(
        deduped_df, "kept_text AS text", "CAST(length(kept_text) AS BIGINT) AS n_chars"
    )
    return updated_df.select(*map(quoted, docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the document chunks with their IDs and positions."""
    return add_checksums(pack_documents(docs, PACKING_TOKENIZER, EOS_TOKEN_ID))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", filter_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialise(stage_fn(spark, docs, sf_dir))
    return docs
