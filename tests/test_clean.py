"""Forward fill, incomplete-row drop and tail: bucketed forms against a plain Python version."""

import random

from pyspark.sql import types as T

from pyspark.sql import functions as F

from barworks.operators.clean import batch_bounds, drop_incomplete_rows, fill_drop_tail, tail_rows
from barworks.staging import deal
from barworks.operators.fill import forward_fill

SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("a", "b", "c")]
)
COLS = ("a", "b", "c")


def random_rows(seed, n=300, symbols=("X", "Y", "Z")):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(n * 3), n):
        sym = rng.choice(symbols)
        vals = [None if rng.random() < 0.4 else rng.randint(0, 9) for _ in COLS]
        rows.append((seq, sym, *vals))
    # odd rows: a symbol whose column c is never present, and a symbol with one row
    rows.append((n * 3 + 1, "EMPTYC", 1, 2, None))
    rows.append((n * 3 + 2, "EMPTYC", None, 3, None))
    rows.append((n * 3 + 3, "ONE", 4, 5, 6))
    return rows


def python_fill(rows):
    out, last = [], {}
    for r in sorted(rows, key=lambda r: r[0]):
        prev = last.setdefault(r[1], [None] * len(COLS))
        vals = []
        for i, v in enumerate(r[2:]):
            if v is not None:
                prev[i] = v
            vals.append(prev[i])
        out.append((r[0], r[1], *vals))
    return out


def python_clean(rows, n):
    complete = [r for r in python_fill(rows) if all(v is not None for v in r[2:])]
    kept = []
    for sym in {r[1] for r in complete}:
        mine = sorted((r for r in complete if r[1] == sym), key=lambda r: r[0])
        kept.extend(mine[-n:] if n is not None else mine)
    return sorted(kept)


def collect(df):
    return sorted(tuple(r) for r in df.select("seq", "symbol", *COLS).collect())


def test_forward_fill_matches_python_under_any_bucket_size(spark):
    rows = random_rows(1)
    df = spark.createDataFrame(rows, SCHEMA)
    want = sorted(python_fill(rows))
    for bucket_rows in (1, 7, 64, 1 << 20):
        assert collect(forward_fill(df, columns=COLS, bucket_rows=bucket_rows)) == want


def test_fused_clean_equals_the_three_steps(spark):
    for seed in (2, 3):
        rows = random_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        for n in (1, 5, 40, None):
            want = python_clean(rows, n)
            for bucket_rows in (3, 50, 1 << 20):
                got = collect(fill_drop_tail(df, n, columns=COLS, bucket_rows=bucket_rows))
                assert got == want, (seed, n, bucket_rows)
                steps = tail_rows(drop_incomplete_rows(forward_fill(df, columns=COLS, bucket_rows=bucket_rows), COLS), n, bucket_rows=bucket_rows)
                assert collect(steps) == want


def test_wholly_empty_column_drops_every_row_of_the_symbol(spark):
    df = spark.createDataFrame([(1, "S", 1, 2, None), (2, "S", 3, 4, None)], SCHEMA)
    assert fill_drop_tail(df, 10, columns=COLS).count() == 0
    assert drop_incomplete_rows(forward_fill(df, columns=COLS), COLS).count() == 0


def test_late_line_at_file_end_is_newest_and_fills_from_just_before(spark):
    # file order, not time: the last line is an earlier correction with a gap
    rows = [(1, "S", 10, 1, 1), (2, "S", 20, 2, 2), (3, "S", None, 3, 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = collect(fill_drop_tail(df, 1, columns=COLS))
    assert got == [(3, "S", 20, 3, 3)]


def test_batch_bounds_per_symbol(spark):
    from helpers import bars

    df = bars(spark, [("A", "2024-01-01 00:00:00", 1, 1, 1, 1, 1, 1), ("A", "2024-01-03 00:00:00", 1, 1, 1, 1, 1, 1), ("B", "2024-02-01 00:00:00", 1, 1, 1, 1, 1, 1)])
    got = {r["symbol"]: (str(r["min_ts"]), str(r["max_ts"])) for r in batch_bounds(df).collect()}
    assert got == {"A": ("2024-01-01 00:00:00", "2024-01-03 00:00:00"), "B": ("2024-02-01 00:00:00", "2024-02-01 00:00:00")}


def test_single_series_without_keys(spark):
    rows = [(r[0], "S", *r[2:]) for r in random_rows(5, symbols=("S",)) if r[1] in ("S",)]
    df = spark.createDataFrame(rows, SCHEMA).drop("symbol")
    want = [(r[0], *r[2:]) for r in python_fill(rows)]
    got = sorted(tuple(r) for r in forward_fill(df, keys=(), columns=COLS, bucket_rows=16).select("seq", *COLS).collect())
    assert got == sorted(want)
    kept = sorted(tuple(r) for r in fill_drop_tail(df, 7, keys=(), columns=COLS, bucket_rows=16).select("seq", *COLS).collect())
    assert kept == [(r[0], *r[2:]) for r in python_clean(rows, 7)]


def test_tasks_of_a_long_archive_do_not_grow_with_it(spark):
    rows = spark.range(2_000_000).select(F.col("id").alias("seq"), F.lit("A").alias("symbol"), F.lit(1).alias("Open"))
    filled = fill_drop_tail(rows, None, columns=["Open"])
    sizes = [r["count"] for r in filled.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2_000_000 and max(sizes) <= 1_000_000
    assert filled._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert deal(rows, 20_000_000, "seq").rdd.getNumPartitions() == 153
