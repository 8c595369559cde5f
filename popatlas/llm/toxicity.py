"""Toxicity scoring with subword embeddings, so that misspelt insults share vectors with their known spellings."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from popatlas.llm.columns import (
    text_as_bytes,
    map_values,
    quoted,
    unwrap_columns,
    expand_struct,
    wrap_columns,
)
from popatlas.llm.scratch import materialise
from popatlas.llm.subwords import (
    SubwordModel,
    predict_probabilities,
    train_subword_model,
)
from popatlas.operators.grouping import first_per_key, union_by_name
from popatlas.runtime import repartition_if_small

SAMPLE_ROWS = 2500
SAMPLE_BYTES = 5_000_000


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> SubwordModel:
    """Train on a hash-based sample of full texts, at most ``sample_rows`` rows and ``sample_bytes`` bytes per class.

    Null ids and labels other than 0 and 1 are ignored. Labels, ids and texts are deduplicated.
    """
    texts = docs.selectExpr(
        f"{quoted(id_column)} AS id", f"{text_as_bytes(quoted(text_column))} AS text"
    )
    labelled_ids = labels.selectExpr(
        f"{quoted(id_column)} AS id",
        f"try_cast({quoted(label_column)} AS INT) AS label",
    )
    labelled_ids = labelled_ids.distinct().join(
        texts.select("id").distinct(), "id", "left_semi"
    )
    sampled_ids = union_by_name(
        labelled_ids.filter(f"label = {label}")
        .orderBy(xxhash64("id"), "id")
        .limit(sample_rows)
        for label in (0, 1)
    )
    sample = texts.join(broadcast(sampled_ids), "id").filter(
        f"length(text) <= {sample_bytes}"
    )
    sample = materialise(
        first_per_key(sample, ["id", "label"], "xxhash64(text)").select("label", "text")
    ).distinct()
    cumulative_bytes_expr = (
        "sum(length(text)) OVER (PARTITION BY label ORDER BY xxhash64(text)) AS n_bytes"
    )
    examples = sorted(
        sample.selectExpr("*", cumulative_bytes_expr)
        .filter(f"n_bytes <= {sample_bytes}")
        .collect()
    )
    return train_subword_model(
        [bytes(row["text"]) for row in examples], [row["label"] for row in examples]
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the full text is toxic, and ``predicted``, 1 if score >= 0.5.

    Scores depend only on the text, so duplicates score the same. Null and empty texts are scored by the bias alone.
    """
    log_odds, bias = model.log_odds()
    log_odds_broadcast = docs.sparkSession.sparkContext.broadcast(log_odds)

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = predict_probabilities(
            texts.to_pylist(), log_odds_broadcast.value, bias
        )
        return pa.StructArray.from_arrays(
            [scores, (scores >= 0.5).astype("int32")], ["score", "predicted"]
        )

    texts = wrap_columns(
        repartition_if_small(docs), f"{text_as_bytes(quoted(text_column))} AS text"
    )
    scored = expand_struct(
        texts, map_values("text", lambda: score_batch, "score double, predicted int")
    )
    return unwrap_columns(scored, "score", "predicted")


def drop_toxic(
    docs: DataFrame, model: SubwordModel, text_column: str = "text"
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return unwrap_columns(
        score_toxicity(
            wrap_columns(docs, f"{quoted(text_column)} AS text"), model
        ).filter("predicted = 0")
    )
