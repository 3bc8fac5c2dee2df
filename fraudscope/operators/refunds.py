"""Refunds matched to the purchases they return.

A refund belongs to the latest earlier purchase of the same card at the same merchant that was
large enough. Joining refunds to all earlier purchases would pair up the whole history of a
busy card, so histories are cut into days. A refund is first sent to the one day that holds its
purchase, found from the largest purchase of each day; there one pass in time order answers all
refunds. Equal questions are asked once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions import event_second, from_cents, to_cents
from fraudscope.operators.history import DAY, totals_before
from fraudscope.session import work_dir
from fraudscope.sources import write_table

ACCOUNT = ["card_id", "merchant_id"]


def latest_at_least(offers: DataFrame, wants: DataFrame, by: list[str]) -> DataFrame:
    """For each want, the latest offer of the same group before it whose ``cents`` are at least its own.

    Both tables have the whole-number columns ``by``, ``at`` and ``cents``, offers also ``id``;
    among offers of the same moment the larger id is later. Returns the wants that have an
    offer, with ``found_id``, ``found_at`` and ``found_cents``. A task reads its groups in order
    and holds only offers that are larger than all later ones.
    """
    columns = [*by, "at", "cents"]
    asked = wants.select(*columns, F.lit(None).cast("long").alias("id"))
    order = [*by, F.col("at"), F.col("id").asc_nulls_first()]  # a want comes before the offers of its moment
    lined = offers.select(*columns, "id").unionByName(asked).repartition(*by).sortWithinPartitions(*order)
    names = [*columns, "found_id", "found_at", "found_cents"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sizes, held = None, [], []  # sizes are negative and rise, as bisect needs
        for batch in batches:
            found = []
            for *key, at, cents, offer in zip(*(column.to_pylist() for column in batch.columns)):
                if key != group:
                    group, sizes, held = key, [], []
                if offer is None:
                    k = bisect_right(sizes, -cents)
                    if k:
                        found.append((*key, at, cents, *held[k - 1]))
                else:
                    while sizes and -sizes[-1] <= cents:
                        sizes.pop()
                        held.pop()
                    sizes.append(-cents)
                    held.append((offer, at, cents))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], names)

    return lined.mapInArrow(scan, ", ".join(f"{name} bigint" for name in names))


def _kept(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once and read by each later step, which would else join and shuffle for them anew."""
    path = work_dir(rows.sparkSession, name, fresh=True)
    return rows.sparkSession.read.schema(rows.schema).parquet(write_table(rows, path))


def match_refunds(tx: DataFrame) -> DataFrame:
    """One row per refund with the purchase it returns, and what has been refunded of that so far.

    ``tx`` holds cleaned distinct transactions. The purchase is the latest of the same card and
    merchant at an earlier second with at least the refund's amount. Several refunds may share
    one; ``refunded`` adds them up in order of time and id. Refunds without a purchase or without
    ``ts`` have nulls there, and purchases without ``ts`` match nothing.
    """
    rows = tx.select("id", "ts", *ACCOUNT, event_second("ts").alias("at"), to_cents("amount").alias("cents"))
    rows = rows.withColumn("day", F.floor(F.col("at") / DAY))
    refunds = rows.where("cents < 0").withColumn("cents", -F.col("cents"))
    accounts = refunds.where("ts is not null").select(*ACCOUNT).distinct()
    purchases = rows.where("cents > 0 and ts is not null").drop("ts").join(accounts, ACCOUNT, "left_semi")
    purchases = _kept(purchases, "refund-purchases")

    # the largest purchase earlier on the day of a refund tells whether its purchase is among them
    wants = refunds.where("ts is not null").select(*ACCOUNT, "day", "at", "cents").distinct()
    earlier = Window.partitionBy(*ACCOUNT, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    both = purchases.select(*ACCOUNT, "day", "at", "cents", F.lit(False).alias("asks")).unionByName(wants.withColumn("asks", F.lit(True)))
    largest = F.max(F.when(~F.col("asks"), F.col("cents"))).over(earlier)
    wants = _kept(both.withColumn("today", F.coalesce(largest >= F.col("cents"), F.lit(False))).where("asks").drop("asks"), "refund-days")

    days = purchases.groupBy(*ACCOUNT, F.col("day").alias("at")).agg(F.max("cents").alias("cents"))
    older = wants.where("not today").select(*ACCOUNT, F.col("day").alias("at"), "cents").distinct()
    day_of = latest_at_least(days.withColumn("id", F.lit(0).cast("long")), older, ACCOUNT)
    day_of = day_of.select(*ACCOUNT, F.col("at").alias("day"), "cents", F.col("found_at").alias("found_day"))
    sent = wants.join(day_of, [*ACCOUNT, "day", "cents"], "left").select(
        *ACCOUNT,
        F.col("at").alias("refund_at"),
        "cents",
        F.when(F.col("today"), F.col("day")).otherwise(F.col("found_day")).alias("day"),
        F.when(F.col("today"), F.col("at")).otherwise((F.col("found_day") + 1) * DAY).alias("at"),
    ).where("day is not null")
    group = [*ACCOUNT, "day"]
    answers = latest_at_least(purchases, sent.select(*group, "at", "cents").distinct(), group)
    matches = sent.join(answers, [*group, "at", "cents"]).select(*ACCOUNT, F.col("refund_at").alias("at"), "cents", "found_id", "found_at", "found_cents")

    matched = _kept(refunds.join(matches, [*ACCOUNT, "at", "cents"], "left"), "refund-matches")
    shared = totals_before(matched.where("found_id is not null"), "found_id", "at", ["cents"])
    same_second = Window.partitionBy("found_id", "at").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = shared.withColumn("refunded", F.col("before_cents") + F.sum("cents").over(same_second)).drop("before_cents")
    alone = matched.where("found_id is null").withColumn("refunded", F.lit(None).cast("long"))
    return shared.unionByName(alone).select(
        "id",
        "ts",
        *ACCOUNT,
        from_cents("cents").alias("refund"),
        F.col("found_id").alias("purchase_id"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("found_at").cast("decimal(18,6)"))).alias("purchase_ts"),
        from_cents("found_cents").alias("purchase_amount"),
        from_cents("refunded").alias("refunded"),
    )
