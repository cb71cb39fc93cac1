"""Near-duplicate document detection using MinHash LSH, odd sketches and exact verification."""

from functools import partial

from pyspark.sql import DataFrame

from hopgraph.llm.joins import join_as_struct
from hopgraph.llm.linking import find_later_duplicates, similarity_classes
from hopgraph.llm.minhash import MinHash
from hopgraph.llm.spans import document_keys, docs_to_excerpts
from hopgraph.llm.tasks import materialize_and_clean_up, unused_column_name


def near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), *, block_bytes: int | None = None
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents that share a band key are candidates. Their similarity is estimated from the popcount
    of the XOR of their odd sketches, which is used to rank pairs and prune clearly dissimilar ones.
    Links are then verified on the full shingle sets. ``component_id`` is the smallest id in the
    connected component, and only that document is marked ``kept``.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    have no component and are kept. Duplicate rows each get the same result, and other columns are
    ignored. Task memory is proportional to the longest text.
    """
    find_clusters = partial(
        similarity_classes, docs_to_excerpts(docs), scheme, block_bytes=block_bytes
    )
    return materialize_and_clean_up(docs.sparkSession, find_clusters).df.selectExpr(
        "doc_id",
        "n_shingles",
        "first_doc_id AS component_id",
        "doc_id <=> first_doc_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` marks as kept, with all columns."""
    duplicates = find_later_duplicates(docs_to_excerpts(docs), scheme).select(
        "doc_id", "version"
    )
    return join_as_struct(
        docs, duplicates, document_keys(), "anti", unused_column_name(docs)
    )
