"""Queries that run each corpus operator with production settings on a directory of tables.

Queries that train a model hold out one fold of the documents so that accuracy can be measured.
A ``*_SQL`` constant next to a query is its DuckDB reference implementation, used by the tests.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm import warc
from hopgraph.llm.decontamination import find_contamination
from hopgraph.llm.language_id import identify_language, train_language_model
from hopgraph.llm.minhash import MinHash
from hopgraph.llm.near_dedup import near_duplicates
from hopgraph.llm.paragraph_dedup import remove_repeated_passages
from hopgraph.llm.quality_classifier import score_quality, train_quality_model
from hopgraph.llm.quality_rules import apply_quality_rules
from hopgraph.llm.suffix_dedup import remove_repeated_bytes
from hopgraph.llm.tables import in_fold, read_table
from hopgraph.llm.toxicity import learn_lexicon, score_toxicity
from hopgraph.llm.unigram import decode_tokens, encode_texts, load_tokenizer
from hopgraph.plans.scratch import scratch_path


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon extended using four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_matches"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back the record metadata."""
    warc_dir = output_dir or scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return warc.resolve_revisits(
        warc.read_warc(spark, warc_dir, payloads=False)
    ).select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY payload) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[k:k + 4])::INT + 1]
                        FOR k IN range(1, 160, 5)], '') AS payload_digest,
       if(original < page_id, 'revisit', 'response') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return per-document statistics."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), 50
    ).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "n_removed",
        "CAST(array_size(spans) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and 50-word passages that also occur in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_removed > 0 AS has_repeats",
        "n_removed",
        "CAST(array_size(spans) AS BIGINT) AS n_spans",
        "text",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the quality rule cascade."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
    )


# Covers every output column except `kept`.
BASE_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda x: regexp_matches(x, '[^ \t-\r]')) AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS k FROM texts),
windows AS (
    SELECT doc_id, k, list(word) OVER five AS run FROM places
    WINDOW five AS (PARTITION BY doc_id ORDER BY k ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
repeats AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(k, k + 5)) AS place FROM repeats) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    return identify_language(docs, train_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether decoding the token ids reproduces its text."""
    tokenizer = load_tokenizer(model_path)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_tokens(encoded, tokenizer).selectExpr(
        "doc_id",
        "token_ids",
        "CAST(coalesce(array_size(token_ids), 0) AS BIGINT) AS n_tokens",
        "decoded <=> text AS round_trip",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on 4-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS k FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, list(word) OVER four AS shingle FROM places
    WINDOW four AS (PARTITION BY doc_id ORDER BY k ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY len(shingle) = 4 OR k = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, a.size, b.doc_id, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reach JOIN links ON src = other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reach.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = component_id AS kept
FROM reach GROUP BY doc_id
"""


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their maximum overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.array_size("matches").alias("n_items"),
        F.coalesce(F.array_max("matches.question_overlap"), F.lit(0.0)).alias(
            "overlap"
        ),
        "matches",
    )
