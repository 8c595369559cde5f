"""Helpers for building small synthetic test corpora."""

import random

from popatlas.runtime import create_local_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ko ri mu sen tal vo ñe lö qui dra pe lin os ét fu".split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, including some two-byte UTF-8 characters."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def documents(spark, rows, num_partitions: int = 3):
    return create_local_table(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df, *names: str):
    """Add string columns whose names collide with the operators' internal columns, plus any in ``names``."""
    names = [
        "given",
        "doc",
        "tie",
        "id",
        "start",
        "spans",
        "bytes",
        "i",
        "turn",
        "odd.`name",
        *names,
    ]
    existing_names = {name.lower() for name in df.columns}
    extra_exprs = [
        f"'extra' AS `{name.replace('`', '``')}`"
        for name in names
        if name.lower() not in existing_names
    ]
    return df.selectExpr("*", *extra_exprs)
