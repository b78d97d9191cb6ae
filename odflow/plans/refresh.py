"""Bringing stored tables up to date month by month, and taking back a faulty load."""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions import months as M
from odflow.functions import parsing as P
from odflow.operators import enrich, flow
from odflow.plans import gold, inputs, silver
from odflow.plans.ingest import landed_rows
from odflow.sources.tables import Lakehouse, input_version

TABLES = (silver.ENRICHED_TABLE, gold.NET_FLOW_TABLE, gold.RUSH_TABLE, gold.FEATURES_TABLE)
_STATES = "months "   # begins the tag of a table that lists the state of each of its months


def _month() -> Column:
    return M.month_of(F.col("service_date"))


def _own_tables(spark: SparkSession, name: str) -> Lakehouse:
    return Lakehouse(spark, f"{Lakehouse(spark).root}/{name}/{uuid.uuid4().hex}", named=False)


def _derive(lake: Lakehouse, months: list[str | None] | None, tag: str) -> None:
    """Write the tables that follow from the enriched trips: whole, or the given months of them."""
    def step(table, source, make):
        if lake.tag(*table) != tag:
            lake.write(make(lake.read(*source, values=months)), *table, by=_month(), only_given=months is not None, values=months, tag=tag)
    step(gold.NET_FLOW_TABLE, silver.ENRICHED_TABLE, flow.net_flow)
    step(gold.RUSH_TABLE, gold.NET_FLOW_TABLE, flow.rush_balance)
    step(gold.FEATURES_TABLE, gold.NET_FLOW_TABLE, flow.demand_features)


def build_months(raw: DataFrame, master: DataFrame, lake: Lakehouse, tag: str) -> None:
    """Write the enriched, net-flow, rebalancing and feature tables with a folder per month."""
    if lake.tag(*silver.ENRICHED_TABLE) != tag:
        lake.write(enrich.enrich_trips(raw, master), *silver.ENRICHED_TABLE, by=_month(), tag=tag)
    _derive(lake, None, tag)


def add_trips(new: DataFrame, master: DataFrame, lake: Lakehouse, tag: str) -> list[str | None]:
    """Add new raw trips to the tables of ``build_months``; returns the months that changed.

    New trips are appended to the enriched table. The others depend on the trips of one day at most, so only the months
    with a new valid trip are read and computed again; all other months keep their files. ``tag`` names the
    new rows: after a stop, the same call makes the writes that were missing, and once more it writes nothing.
    Station coordinates of trips stored before stay as they are.
    """
    rows = enrich.enrich_trips(new, master)
    changed = [r[0] for r in rows.select(_month()).distinct().collect()]
    if changed:
        if lake.tag(*silver.ENRICHED_TABLE) != tag:
            lake.write(rows, *silver.ENRICHED_TABLE, mode="append", by=_month(), tag=tag)
        _derive(lake, changed, tag)
    return changed


def _fingerprint(df: DataFrame) -> Column:
    """Row count and sum of row hashes of a group: equal for equal rows in any order, repeated ones included."""
    return F.concat_ws(":", F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")))


def month_states(raw: DataFrame, master: DataFrame) -> dict[str | None, str]:
    """Per month of raw trips (None for unreadable dates) what tells one state of its rows, or of the stations, from another."""
    stations = master.agg(_fingerprint(master)).first()[0]
    months = raw.groupBy(M.month_of(P.compact_date("service_date"))).agg(_fingerprint(raw))
    return {month: f"{state}/{stations}" for month, state in months.collect()}


def follow_raw_trips(raw: DataFrame, master: DataFrame, lake: Lakehouse) -> list[DataFrame]:
    """Bring the four tables in line with the raw trips, and return them in the order of ``TABLES``.

    One pass over the raw trips finds the months whose rows were added, removed or corrected since each table was
    written. Only these are computed again; all others keep their files. The result equals a rebuild of the whole
    history, which happens if a table is new, was written by another job, or if the station master has changed.
    A run after a stop makes the writes that are missing. Runs with different trips must follow one another.
    """
    now = month_states(raw, master)
    tag = _STATES + json.dumps(sorted(now.items(), key=str))

    def trips_of(months):
        wanted = F.coalesce(M.month_of(P.compact_date("service_date")), F.lit("")).isin([m or "" for m in months or []])
        return raw if months is None else raw.filter(wanted)

    def step(table, make, order=()):
        last = lake.tag(*table) or ""
        if last == tag:
            return lake.reopen(*table)
        old = dict(json.loads(last.removeprefix(_STATES))) if last.startswith(_STATES) else None
        months = None if old is None else [m for m in {**old, **now} if old.get(m) != now.get(m)]
        return lake.write(make(months), *table, by=_month(), only_given=months is not None, values=months, sort_within=order, tag=tag)
    return [step(silver.ENRICHED_TABLE, lambda months: enrich.enrich_trips(trips_of(months), master)),
            step(gold.NET_FLOW_TABLE, lambda months: flow.net_flow(lake.read(*silver.ENRICHED_TABLE, values=months))),
            step(gold.RUSH_TABLE, lambda months: flow.rush_balance(lake.read(*gold.NET_FLOW_TABLE, values=months))),
            step(gold.FEATURES_TABLE, lambda months: flow.demand_features(lake.read(*gold.NET_FLOW_TABLE, values=months)), gold.FEATURE_ORDER)]


def changed_months_refresh(spark: SparkSession, source: str, lake: Lakehouse | None = None) -> DataFrame:
    """Adds the newly landed rows to the tables of the trip history; returns the rows per table and month, and whether
    the month was written again.

    Without given tables, each call builds the history's tables first.
    """
    lake = lake or _own_tables(spark, "by-month")
    master = inputs.station_master(spark, source)
    history = str(input_version(spark, source, (inputs.RAW_TRIPS, inputs.STATION_MASTER)))
    if not (lake.tag(*TABLES[-1]) or "").startswith(history):
        build_months(inputs.raw_trips(spark, source), master, lake, history)
    landed = history + str(input_version(spark, source, (inputs.LANDED_LINES,)))
    changed = add_trips(landed_rows(inputs.landed_lines(spark, source)), master, lake, landed) if lake.tag(*TABLES[-1]) != landed else []
    again = reduce(lambda found, m: found | F.col("ym").eqNullSafe(F.lit(m)), changed, F.lit(False))
    return reduce(DataFrame.union, [lake.read(*t).groupBy(_month().alias("ym")).agg(F.count("*").alias("row_count")).select(
        F.lit(t[1]).alias("table_name"), "ym", "row_count", again.alias("rewritten")) for t in TABLES])


def table_rollback(spark: SparkSession, source: str, faulty: str = "od_merged_q2.csv", lake: Lakehouse | None = None) -> DataFrame:
    """Loads a file that repeats trips of others, then restores the net-flow and rebalancing tables of the load before.

    Returns rows and departures of each table's versions: without the faulty file, with it, and restored.
    """
    lake = lake or _own_tables(spark, "rollback")
    raw, master = inputs.raw_trips(spark, source), inputs.station_master(spark, source)
    numbers: dict = {gold.NET_FLOW_TABLE: [], gold.RUSH_TABLE: []}

    def made(table):
        numbers[table].append(lake.versions(*table).get().number)
    for rows in (raw.filter(F.col("source_file") != faulty), raw):
        net = lake.write(flow.net_flow(enrich.enrich_trips(rows, master)), *gold.NET_FLOW_TABLE)
        lake.write(flow.rush_balance(net), *gold.RUSH_TABLE)
        for table in numbers:
            made(table)
    for table, found in numbers.items():
        lake.restore(*table, found[0])
        made(table)
    outflow = {gold.NET_FLOW_TABLE: "outflow", gold.RUSH_TABLE: "rush_outflow"}
    return reduce(DataFrame.union, [lake.read(*table, number=n).agg(F.count("*").alias("row_count"), F.coalesce(F.sum(outflow[table]), F.lit(0)).alias(
        "outflow")).select(F.lit(table[1]).alias("table_name"), F.lit(k).alias("version"), "row_count", F.col("outflow").cast("bigint"))
        for table, found in numbers.items() for k, n in enumerate(found, 1)])
