"""Test that sketches stay within their error and size bounds at full capacity."""

from pyspark.sql.functions import count_if

from streamguard.batch.denylist_audits import build_bloom_filter
from streamguard.operators.sketches import CountMinSketch, probe_bloom_filter
from streamguard.sinks.folders import AtomicFolder
from tests.support import rows_of


def test_merged_count_min_sketch_stays_within_error_bounds(spark):
    sketch = CountMinSketch(width=512)
    items_df = spark.range(20_000).selectExpr(
        "string(id) AS item", "1 + 5000 div (id + 1) AS n"
    )
    partial_sketches = (
        sketch.build(items_df.filter(predicate), "item", "n")
        for predicate in ("item < '3'", "item >= '3'")
    )
    merged_df = sketch.merge(*partial_sketches)
    assert rows_of(merged_df) == rows_of(sketch.build(items_df, "item", "n"))
    assert merged_df.count() <= sketch.width * sketch.depth

    counts = dict(rows_of(items_df))
    errors = sorted(
        estimate - counts[item]
        for item, estimate in rows_of(sketch.estimate(merged_df, items_df, "item", "n"))
    )
    assert errors[0] >= 0 and errors[
        len(errors) * 99 // 100
    ] <= 2.72 / sketch.width * sum(counts.values())


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    names_df = spark.range(400_000).selectExpr(
        "'name' || id AS black_name", "id % 2 = 0 AS listed"
    )
    build_bloom_filter(names_df.filter("listed")).write.parquet(
        path := str(tmp_path / "screen")
    )
    assert AtomicFolder(spark, path).size() < 3 * 200_000

    probed_df = probe_bloom_filter(
        spark.read.parquet(path), names_df, "black_name", "suspected"
    )
    positive_counts = dict(
        rows_of(probed_df.groupBy("listed").agg(count_if("suspected")))
    )
    assert positive_counts[True] == 200_000 and positive_counts[False] < 600
