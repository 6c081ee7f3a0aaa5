"""Publish what each day's deliveries changed in a type-1 table, so that consumers need not read the table again.

``root`` holds two tables: ``changes``, which only grows, and the winning event of every key, which the next run
starts from.  A run adds the days that landed since the last one.  A day is published once, so its deliveries
must be complete; a run that failed half way is replaced by the next.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeledger.operators import changes
from changeledger.operators.changes import DELETE_FLAG, ChangeSpec
from changeledger.session import new_work_dir
from changeledger.sources.tables import read_if_exists
from changeledger.streaming.changed_rows import ChangedRows

_AFTER = "_after"


def publish_daily_changes(events: DataFrame, root: str, spec: ChangeSpec, day: str) -> DataFrame:
    """Add the changes of newly landed days to those published under ``root``, and return all of them.

    ``events`` is the feed so far with the date that each event landed in column ``day``.  The result has one row
    for each day and key whose row in the type-1 table differs from the day before: ``day``, ``change`` (insert,
    update or delete) and the table's columns, for a delete as they were.  Events reduce to one winner for each
    key and day before anything is compared, so a key of any size leaves a row a day at most.
    """
    spark, keys = events.sparkSession, list(spec.keys)
    winners = ChangedRows(spark, f"{root}/winners")
    published = winners.last_batch()
    number = F.unix_date(day)
    new = events if published is None else events.where(number > published)
    fields = [c for c in events.columns if c != day]
    order = F.struct(spec.sequence_by, DELETE_FLAG, *spec.ranking_columns(events.select(*fields)))

    daily = f"{new_work_dir(spark, 'daily-winners')}/rows"
    changes.latest_per_key(new, replace(spec, keys=(*keys, day))).select(*keys, number.alias("_day"), order.alias("_best")).write.parquet(daily)
    landed = spark.read.parquet(daily)
    last = landed.agg(F.max("_day")).first()[0]
    if last is not None:
        old = winners.of(landed.select(*keys))
        both = landed if old is None else landed.unionByName(old.withColumn("_day", F.lit(published)))
        by_day = Window.partitionBy(*keys).orderBy("_day")
        row = F.struct(*[c if c in keys else F.col("_state")[c].alias(c) for c in spec.columns])
        shown = (both.withColumn("_state", F.max("_best").over(by_day))
                 .select(*keys, "_day", F.when(~F.col("_state")[DELETE_FLAG], row).alias("_new"))
                 .withColumn("_old", F.lag("_new").over(by_day)))
        change = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update"))
        differs = ~F.col("_new").eqNullSafe(F.col("_old"))
        is_new = F.lit(True) if published is None else F.col("_day") > published
        # A run that starts where a failed one did writes to the same folder.
        (shown.where(differs & is_new)
         .select(F.date_from_unix_date("_day").alias(day), change.alias("change"), F.coalesce("_new", "_old").alias("_row"))
         .select(day, "change", "_row.*")
         .write.mode("overwrite").parquet(f"{root}/changes/{_AFTER}={'start' if published is None else published}"))
        winners.add(last, both.groupBy(*keys).agg(F.max("_best").alias("_best")), keys)
    saved = read_if_exists(spark, f"{root}/changes")
    if saved is None:
        return events.select(day, F.lit("").alias("change"), *spec.columns).limit(0)
    return saved.drop(_AFTER)
