"""Tests for join strategies and record shuffles with skewed keys."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopgraph.llm.joins import join_as_struct
from hopgraph.llm.parcels import (
    RecordShuffle,
    keyed_record_dtype,
    records,
    find_shared_records,
)
from hopgraph.llm.tasks import materialize_step
from tests.llm.corpora import with_conflicting_columns


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
@pytest.mark.parametrize(
    "limit", ["1m", "480", "-1"], ids=["broadcast", "filtered", "shuffled"]
)
def test_join_as_struct_matches_plain_join(spark, configure, limit, how):
    left_df = with_conflicting_columns(
        spark.range(600).selectExpr("CAST(nullif(id % 500, 7) AS INT) AS doc_id")
    )
    lookup = materialize_step(
        spark.range(0, 700, 7).selectExpr("id AS key", "id % 3 AS verdict")
    )
    right_df = lookup.df.select(F.struct("*").alias("found"))
    expected = left_df.join(right_df, F.expr("doc_id = found.key"), how).collect()
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    actual = join_as_struct(left_df, lookup, {"key": F.col("doc_id")}, how).collect()
    assert Counter(actual) == Counter(expected)


def test_hot_key_is_spread_across_buckets(spark):
    dtype = keyed_record_dtype()

    def extract_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield records(dtype, key=np.where(ids % 3 == 0, 0, ids), owner=ids)

    def count_records(shared_records):
        return {"n": [len(shared_records)]}

    counts = find_shared_records(
        spark.range(30_000),
        extract_records,
        RecordShuffle(dtype, 20),
        count_records,
        "n BIGINT",
    )
    bucket_sizes = [row.n for row in counts.collect()]
    assert sum(bucket_sizes) == 10_000 and max(bucket_sizes) < 600
