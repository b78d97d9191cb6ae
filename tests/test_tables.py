"""Stored tables: complete versions only, also while they are written, and earlier ones kept."""

import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from odflow.plans import monthly
from odflow.sources.tables import Lakehouse

TABLE = ("gold", "example")


def _numbers(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_versions_append_and_restore(spark, lake):
    lake.write(spark.range(3), *TABLE)
    second = lake.write(spark.range(3, 5), *TABLE, mode="append", tag="more")
    assert lake.tag(*TABLE) == "more" and _numbers(second) == [0, 1, 2, 3, 4]
    lake.write(spark.range(9, 10), *TABLE)
    assert _numbers(lake.read(*TABLE)) == [9] and _numbers(second) == _numbers(lake.read(*TABLE, number=2)) == [0, 1, 2, 3, 4]
    assert _numbers(lake.restore(*TABLE, 1)) == _numbers(spark.table("gold.example")) == [0, 1, 2]
    assert len(lake.superseded(*TABLE, keep=1)) == 2 and len(lake.superseded(*TABLE, keep=4)) == 0
    with pytest.raises(FileNotFoundError):
        lake.read("gold", "never_written")


def test_folders_by_value(spark, lake):
    rows = spark.createDataFrame([(1, "a b,{c}.csv"), (2, "x%"), (3, None), (4, "x%")], "id long, file string")
    first = lake.write(rows, *TABLE, by="file")
    assert sorted(map(str, first.collect())) == sorted(map(str, spark.table("gold.example").collect())) == sorted(map(str, rows.collect()))
    files = set(lake.read(*TABLE, values=["a b,{c}.csv", None]).inputFiles())
    new = lake.write(rows.where("id = 2"), *TABLE, by="file", only_given=True)
    assert _numbers(new) == [1, 2, 3] and files < set(new.inputFiles())
    assert _numbers(lake.write(rows.limit(0), *TABLE, by="file", only_given=True, values=[None])) == [1, 2]
    assert _numbers(lake.remove(*TABLE, ["x%", "unknown"])) == [1]
    assert lake.remove(*TABLE, ["a b,{c}.csv"]).count() == spark.table("gold.example").count() == 0


def test_failed_write_leaves_the_table(spark, lake):
    lake.write(spark.range(3), *TABLE)
    with pytest.raises(Exception, match="stopped halfway"):
        lake.write(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped halfway"))).otherwise(F.col("id")).alias("id")), *TABLE)
    assert _numbers(lake.read(*TABLE)) == [0, 1, 2]


def test_writes_at_the_same_time_are_all_kept(spark, lake):
    threads = [threading.Thread(target=lake.write, args=(spark.range(k, k + 1), *TABLE, "append")) for k in range(6)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert _numbers(lake.read(*TABLE)) == list(range(6))


def test_two_monthly_runs_at_once(spark, monkeypatch):
    monkeypatch.setattr(monthly.forecast, "all_stations_run", lambda *a, **k: (_ for _ in ()).throw(InterruptedError()))
    root, failures = tempfile.mkdtemp(prefix="odflow-both-"), []

    def run():
        try:
            monthly.monthly_run(spark, data_dir("sf0.001"), lake=Lakehouse(spark, root))
        except InterruptedError:
            return
        except Exception as e:
            failures.append(e)
    threads = [threading.Thread(target=run) for _ in range(2)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert not failures
