"""Tests for executor-side helpers and for joining group totals on skewed keys."""

import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.llm.frames import BroadcastObject, join_group_totals
from landfall.llm.packing import compress, decompress
from landfall.llm.words import ALPHANUMERIC, LOWER_CASE, split_words

PATTERNS = {LOWER_CASE: rb"[^ \t-\r]+", ALPHANUMERIC: rb"[0-9a-z\x80-\xff]+"}
TEXTS = st.lists(
    st.none() | st.text("aA\x00é ,\n", max_size=40) | st.text(), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_hashes_are_equal_iff_words_are_equal(texts, rule):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], rule)
    pairs = set()
    for row, text in enumerate(texts):
        matches = list(re.finditer(PATTERNS[rule], (text or "").encode().lower()))
        spans = [words.byte_span(row, i, i + 1) for i in range(words.counts[row])]
        assert spans == [match.span() for match in matches]
        pairs |= set(zip((match[0] for match in matches), words.of(row), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_array_compression_round_trip(values):
    arrays = np.array(values, np.int64), np.array(values, np.int64).astype(np.uint16)
    restored = decompress(compress(*arrays), np.int64, np.uint16)
    assert [array.tolist() for array in restored] == [
        array.tolist() for array in arrays
    ]


def test_broadcast_object_unpickles_without_library_installed(spark):
    broadcast = BroadcastObject(spark, split_words(pa.array(["a b"]), LOWER_CASE))
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).counts)"
    isolated_command = [sys.executable, "-I", "-c", script]
    assert (
        subprocess.check_output(isolated_command, input=broadcast._pickled.value)
        == b"[2]\n"
    )


def test_join_group_totals_spreads_skewed_key_across_partitions(spark, no_broadcasts):
    coalesce_conf = "spark.sql.adaptive.coalescePartitions.enabled"
    df = spark.range(3000).withColumn("key", F.greatest("id", F.lit(1999)))
    joined_df = join_group_totals(
        df, df.groupBy("key").agg(F.count("*").alias("n")), "key", "id"
    )
    spark.conf.set(coalesce_conf, "false")
    try:
        results = joined_df.select("n", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(coalesce_conf)
    assert Counter(n for n, _ in results) == {2000: 2000, 1: 1000}
    assert max(Counter(partition_id for _, partition_id in results).values()) < 700
