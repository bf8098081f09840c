"""Country totals in which a correction replaces the earlier amount and a delete retracts it.

The streaming state holds the latest message per key. When a newer one arrives, the old amount is
retracted from the totals and the new one added, so a batch's cost depends only on its own messages.

Subtracting floats would leave rounding errors, and could not undo an infinity. But every 32-bit
amount is an integer multiple of some power of two, its step. The stored totals count those units
per country and step as integers, so retractions are exact.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    isnull,
    left,
    length,
    lit,
    log2,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from saleslens.functions.amounts import is_finite_amount
from saleslens.functions.columns import all_not_null, sum_columns, expand_struct_once
from saleslens.schemas import POSITION_COLUMNS
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.tables import StoredTable
from saleslens.streaming.jobs import StreamJob
from saleslens.streaming.replay import run_in_batches
from saleslens.streaming.runs import StreamRun
from saleslens.workspace import new_folder

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One version of a key. ``payment`` is the country and amount as JSON, or empty for a delete,
# since nulls are not preserved through a stateful Python function.
_VERSION_SCHEMA = (
    "key string, time long, msg_partition long, msg_offset long, payment string"
)
_PAYMENT_SCHEMA = "country string, amount float"
_VERSION_SORT_COLUMNS = ["time", *POSITION_COLUMNS]
_NULL_TIME_SENTINEL = -(2**63)

# A float has 24 significant bits. One extra bit allows for rounding in the logarithm.
_UNIT_BITS = 25


class NetCountryTotals(StreamJob):
    """Maintain country totals over the latest message per key, excluding deleted keys."""

    name = "net_totals"

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        keyed = messages.where(all_not_null("msg_key")).withColumn(
            "deletes", isnull("msg_value")
        )
        decoded = decode_payments(keyed, ["country", "amount"], keep=keyed.columns)
        payment = when(col("deletes"), "").otherwise(
            to_json(struct("country", "amount"))
        )
        versions = decoded.select(
            F.hex("msg_key").alias("key"),
            coalesce(unix_micros("msg_timestamp"), lit(_NULL_TIME_SENTINEL)).alias(
                "time"
            ),
            *POSITION_COLUMNS,
            payment.alias("payment"),
        )
        # Keys that differ only in their last two bytes share a state row, and so one Python call.
        key_prefix = left("key", length("key") - 4)
        changes = (
            versions.mapInPandas(_deduplicate_frames, versions.schema)
            .withColumn("neighbours", key_prefix)
            .groupBy("neighbours")
            .applyInPandasWithState(
                _emit_changelog,
                "change int, payment string",
                f"versions array<struct<{_VERSION_SCHEMA}>>",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return run.each_batch(changes, self.name, self._apply)

    def _apply(self, changes: DataFrame, token: str) -> None:
        if self.table.has_applied(token):
            # Spark commits streaming state only when a batch is evaluated, so force a no-op write.
            changes.write.save(format="noop", mode="append")
            return
        amounts = changes.select(
            "change", expand_struct_once(from_json("payment", _PAYMENT_SCHEMA))
        )
        units = (
            when(_is_finite_nonzero(), col("amount") / _amount_step())
            .otherwise(1)
            .cast("bigint")
        )
        entries = amounts.select(
            "country",
            _amount_step().alias("step"),
            col("change").alias("payments"),
            (col("change") * units).alias("units"),
        )
        if self.table.exists():
            entries = entries.union(self.table.read())
        totals = entries.groupBy("country", "step").agg(
            *sum_columns("payments", "units")
        )
        self.table.replace(totals.where(col("payments") > 0), token)

    def result(self) -> DataFrame:
        by_country = self.table.read().groupBy("country")
        return by_country.agg(
            *sum_columns("payments"),
            F.sum(when(all_not_null("step"), col("payments")).otherwise(0)).alias(
                "orders"
            ),
            F.sum(col("units") * col("step")).alias("sales"),
        )


def _is_finite_nonzero() -> Column:
    return is_finite_amount() & (col("amount") != 0)


def _amount_step() -> Column:
    """Return the amount's power-of-two step, or the amount itself if zero, infinite or null."""
    step = F.pow(2.0, floor(log2(F.abs("amount"))) + 1 - _UNIT_BITS)
    return when(_is_finite_nonzero(), step).otherwise(col("amount"))


def _deduplicate_frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest row per key in each frame, so a hot key does not skew the shuffle."""
    for frame in frames:
        yield frame.sort_values(_VERSION_SORT_COLUMNS).drop_duplicates(
            "key", keep="last"
        )


def _emit_changelog(
    neighbours: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state, emitting -1 for each superseded payment and 1 for each new one."""
    previous = {
        version[0]: tuple(version) for version in (state.get[0] if state.exists else ())
    }
    latest = dict(previous)
    for *version, _ in chain.from_iterable(
        frame.to_numpy().tolist() for frame in frames
    ):
        if version[0] not in latest or tuple(version[1:4]) > latest[version[0]][1:4]:
            latest[version[0]] = tuple(version)
    state.update((list(latest.values()),))

    old = set(previous.values())
    new = set(latest.values())
    changes = [(-1, version[-1]) for version in old - new]
    changes += [(1, version[-1]) for version in new - old]
    yield pd.DataFrame(
        [change for change in changes if change[1]], columns=["change", "payment"]
    )


def stream_net_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live topic in three batches into country totals net of corrections and deletes."""
    job = NetCountryTotals(spark, new_folder(spark, "net-totals"))
    return run_in_batches(spark, job, datasets.live_topic(data_dir), legs=[3])
