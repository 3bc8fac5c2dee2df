"""A hot id copied across many partitions, and newest-snapshot reads of the monthly table."""

from pyspark.sql import functions as F

from fraudscope.operators.cleaning import distinct_transactions


def test_hot_id_copies_collapse_to_one_row(spark):
    # Made-up rows: id 7 makes up a third of all rows, spread over every partition,
    # next to ids that appear once, twice, and one row with a null text column.
    hot = spark.range(0, 3000, numPartitions=12).select(
        F.lit(7).cast("long").alias("id"), F.lit("$1.00").alias("amount"), F.lit(None).cast("string").alias("errors")
    )
    rest = spark.range(100, 6100, numPartitions=12).select(
        (F.col("id") % 5000 + 100).alias("id"),
        F.concat(F.lit("$"), (F.col("id") % 5000).cast("string")).alias("amount"),
        F.when(F.col("id") % 5000 == 0, F.lit("Bad PIN")).alias("errors"),
    )
    rows = hot.unionByName(rest)
    got = sorted((tuple(r) for r in distinct_transactions(rows).collect()), key=repr)
    expected = sorted({tuple(r) for r in rows.collect()}, key=repr)
    assert got == expected
    assert sum(1 for r in got if r[0] == 7) == 1
    assert len(got) == 5001


def test_partial_aggregate_runs_before_the_shuffle(spark, capsys):
    rows = spark.range(0, 100, numPartitions=4).select((F.col("id") % 3).alias("id"), F.lit("x").alias("amount"))
    distinct_transactions(rows).explain()
    plan = capsys.readouterr().out
    first_exchange = plan.find("Exchange")
    assert plan.count("HashAggregate") >= 2
    assert plan.rfind("HashAggregate") > first_exchange, "map-side combine must come before the exchange"
