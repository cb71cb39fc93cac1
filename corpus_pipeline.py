"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. Every stage except
the last returns the same columns as ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm.decontamination import find_contamination
from hopgraph.llm.near_dedup import drop_near_duplicates
from hopgraph.llm.paragraph_dedup import remove_repeated_passages
from hopgraph.llm.quality_classifier import score_quality, train_quality_model
from hopgraph.llm.tables import read_table
from hopgraph.llm.unigram import encode_texts, load_tokenizer
from hopgraph.plans.scratch import ScratchFolder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop the documents it rejects."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _restore_columns(
        score_quality(_nest_passthrough_columns(docs), model).where("predicted = 1"),
        docs,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, dropping any document this leaves blank."""
    deduped = remove_repeated_passages(_nest_passthrough_columns(docs)).where(
        r"n_removed = 0 OR text RLIKE r'\S'"
    )
    if "n_chars" in docs.columns:
        length = F.expr("IF(n_removed > 0, char_length(text), others.n_chars)")
        deduped = deduped.withColumn(
            "others", F.col("others").withField("n_chars", length)
        )
    return _restore_columns(deduped, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged = find_contamination(
        _nest_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged.where("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, token_ids, n_tokens)`` for each document. Null text has no tokens."""
    return encode_texts(docs, load_tokenizer()).selectExpr(
        "doc_id",
        "token_ids",
        "CAST(coalesce(array_size(token_ids), 0) AS BIGINT) AS n_tokens",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is written to the shared scratch directory as Parquet and read back. Its
    intermediate tables and the previous stage's output are deleted once the write completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        output = ScratchFolder(spark)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output.path)
        if previous_output is not None:
            previous_output.remove()
        docs = spark.read.schema(result.schema).parquet(output.path)
        previous_output = output
    return docs


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that operators cannot overwrite them."""
    passthrough = F.struct(*map(_quote_identifier, docs.drop("text").columns))
    return docs.select("doc_id", "text", passthrough.alias("others"))


def _restore_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("text", "others.*").select(
        *map(_quote_identifier, docs.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
