"""Helpers for generating synthetic text and DataFrames that exercise edge cases in text operators."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "be", "du", "ñe", "an"]
# Output and intermediate column names used by the operators, added to inputs to expose name collisions.
CLASHING_NAMES = """
    score kept rejected threshold size shard slot set_id text_hash buckets spans ids n_words perplexity component_id
    containment item_id toxic rank position json place kind count first draw rows copy linked _asks _key
""".split()


def vocabulary(rng, size=3000):
    return sorted(
        {"".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(size)}
    )


WORDS = vocabulary(random.Random(0))


def random_text(rng, length, words=WORDS):
    return " ".join(rng.choices(words, k=length))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def table(spark, records, schema, clashing=True):
    """Create a three-partition DataFrame, by default adding a dummy column for each missing ``CLASHING_NAMES`` entry."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
        )
    )
    extra_columns = {
        name: lit("extra")
        for name in CLASHING_NAMES
        if clashing and name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def make_documents_df(spark, texts):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as the id."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(
        spark,
        [(*pair, None) for pair in pairs],
        "doc_id long, text string, lang string",
    )


def shingle_set(words, shingle_size):
    return (
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )
