"""Small synthetic test corpora. All prose is generated from random syllables."""

import random
import re

from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ra", "té", "vo", "zu", "pi", "do", "ße")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with new, distinct words."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_df(spark, rows, schema=DOCS_SCHEMA):
    return spark.createDataFrame(list(rows), schema)


def make_edge_case_rows(first_id=9000):
    """Build rows covering null, empty, blank and very long text, a duplicate and a null id."""
    long_text = generate_text("long", 60_000)
    texts = [
        None,
        "",
        " \n\t\n",
        "x",
        "x" * 5_000,
        "猫 😀 \x00\r\n",
        long_text,
        generate_text("twice", 70),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, generate_text("twice", 70))]


def with_conflicting_columns(df, *extra_names):
    """Add columns that collide with the operators' own column names, plus one that needs quoting."""
    for name in ("added", "version", "offset", "label", "odd.name", *extra_names):
        df = df.withColumn(name, F.lit("mine"))
    return df
