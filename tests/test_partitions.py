"""Tables updated by partition: what is rewritten, what stays, and what readers see. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans import jobs
from tidemark.sources import partitions, store

SCHEMA = "symbol string, bar_date date, close double"
BARS = [("A", dt.date(2022, 5, 1), 1.0), ("A", dt.date(2023, 5, 1), None), ("B", dt.date(2023, 5, 1), 2.0), ("B", dt.date(2024, 5, 1), 3.0)]


def test_only_changed_partitions_are_written(spark, scratch):
    put = lambda rows, **how: partitions.update(spark, scratch, spark.createDataFrame(rows, SCHEMA).repartition(3), "year(bar_date)", SCHEMA, **how)
    held = lambda: sorted(map(tuple, partitions.read(spark, scratch, SCHEMA).collect()), key=str)
    folders = lambda: partitions._parts(spark, scratch)[1]
    assert held() == []
    assert put(BARS) == ["2022", "2023", "2024"] and held() == sorted(BARS, key=str)
    first = folders()
    assert put(BARS[::-1]) == [] and folders() == first

    fixed = [*BARS[:1], ("A", dt.date(2023, 5, 1), 9.0), *BARS[2:]]
    assert put(fixed) == ["2023"] and held() == sorted(fixed, key=str)
    assert {y for y in first if folders()[y] == first[y]} == {"2022", "2024"}
    assert put(BARS[1:3], among=["2023"]) == ["2023"] and held() == sorted(BARS, key=str)
    assert put(BARS[:1]) == ["2023", "2024"] and held() == BARS[:1]
    assert put([]) == ["2022"] and held() == []


def test_an_update_that_stops_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    rows = spark.createDataFrame(BARS, SCHEMA)
    partitions.update(spark, scratch, rows, "year(bar_date)", SCHEMA)
    write = store.write_table

    def stopping(df, path, *args, **how):
        if path.endswith("versions"):
            raise OSError("stopped")
        write(df, path, *args, **how)

    monkeypatch.setattr(store, "write_table", stopping)
    with pytest.raises(OSError):
        partitions.update(spark, scratch, rows.limit(1), "year(bar_date)", SCHEMA)
    assert partitions.read(spark, scratch, SCHEMA).count() == 4


@pytest.mark.parametrize("job", [jobs.bars_upsert, jobs.signal_sink])
def test_a_second_call_changes_nothing(spark, data_dir, scratch, job):
    first = sorted(map(str, job(spark, f"{data_dir}/sf0.001", scratch).collect()))
    listed = spark.read.parquet(f"{scratch}/versions").count()
    assert sorted(map(str, job(spark, f"{data_dir}/sf0.001", scratch).collect())) == first and first
    assert spark.read.parquet(f"{scratch}/versions").count() == listed
