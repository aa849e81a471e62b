"""CSV landing files in and CSV reports out."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.sources.csv import NA_TOKENS, read_csv, write_csv
from plantpulse.sources.feeds import ORDERS_RAW_SCHEMA, read_orders_raw


def test_round_trip_keeps_text_and_maps_tokens(spark, scratch_dir):
    # Made-up order messages with awkward text: padding, tabs, embedded
    # newlines, quotes, commas, Unicode and the missing-value tokens.
    texts = [" open", "\tOpen\n", 'say "hi", ok', "ＯＰＥＮ", "line1\nline2", "N/A", "NaN", " NA", "", None, "null"]
    rows = [
        (f"ORD{i:011d}", "PLT01", t, "MAT00001", "2024-01-01 10:00:00", "2024-01-05", i - 3, t, "x", i,
         datetime(2024, 1, 1, 0, 0, i, 123456))
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, ORDERS_RAW_SCHEMA)
    write_csv(df.repartition(3), f"{scratch_dir}/landing")
    back = read_csv(spark, f"{scratch_dir}/landing", ORDERS_RAW_SCHEMA)
    got = {r.feed_offset: r for r in back.collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = None if t is None or t in NA_TOKENS else t
        assert got[i].status == want, (t, got[i].status)
        assert got[i].supplier_id == want
        assert got[i].quantity == i - 3
        assert got[i].ingested_at == datetime(2024, 1, 1, 0, 0, i, 123456)


def test_large_files_are_loaded_without_a_shuffle(spark, small, scratch_dir, capsys):
    write_csv(read_orders_raw(spark, small), f"{scratch_dir}/landing")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        read_csv(spark, f"{scratch_dir}/landing", ORDERS_RAW_SCHEMA).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_bad_numbers_become_null(spark, scratch_dir):
    path = f"{scratch_dir}/bad.csv"
    with open(path, "w") as fh:
        fh.write(",".join(ORDERS_RAW_SCHEMA.fieldNames()) + "\n")
        fh.write("ORD1,P,S,M,d,e,NaN,st,u,7,2024-01-01 00:00:00.000001\n")
        fh.write("ORD2,P,S,M,d,e,12x,st,u,8,not a time\n")
    rows = sorted(read_csv(spark, path, ORDERS_RAW_SCHEMA).collect(), key=lambda r: r.feed_offset)
    assert [r.quantity for r in rows] == [None, None]
    assert rows[0].ingested_at == datetime(2024, 1, 1, 0, 0, 0, 1)
    assert rows[1].ingested_at is None


def test_plain_files_keep_the_copy_that_stands_last(spark, scratch_dir):
    from plantpulse.operators.dedupe import keep_last
    from plantpulse.sources import feeds
    from plantpulse.sources.csv import read_feed_csv

    names = [f for f in feeds.ORDERS_RAW_SCHEMA.fieldNames() if f not in ("feed_offset", "ingested_at")]
    copies = {"a": ["O1,first", "O2,only", "O1,second"] + [f"X{i},x" for i in range(500)], "b": ["O1,last"], "c": ["O3,early", "O3,late"]}
    for name, lines in copies.items():
        rows = [f"{line.split(',')[0]},P1,S1,M1,2024-01-01 00:00:00,2024-01-02,5,{line.split(',')[1]}," for line in lines]
        with open(f"{scratch_dir}/{name}.csv", "w") as f:
            f.write("\n".join([",".join(names), *rows]) + "\n")
    found = read_feed_csv(spark, scratch_dir, feeds.ORDERS_RAW_SCHEMA)
    assert found.columns == feeds.ORDERS_RAW_SCHEMA.fieldNames()
    last = {r.order_id: r.status for r in keep_last(found, ["order_id"]).collect()}
    assert (last["O1"], last["O2"], last["O3"]) == ("last", "only", "late")


# Made-up orders whose labels hold line breaks, quotes and commas.
LABELS = ["open", 'a "quoted" one,\nwith "lines"\n', "\n\n", "x\r\ny", '"', "late, again", "ends in return\r"]
NAMES = ORDERS_RAW_SCHEMA.fieldNames()


def _orders(spark, count):
    rows = [
        (f"O{i % 97}", f"P{i}", "S", LABELS[i % len(LABELS)] * (1 + i % 3), "d", "e", i, LABELS[(i + 3) % len(LABELS)], "u", i, datetime(2024, 1, 1))
        for i in range(count)
    ]
    return spark.createDataFrame(rows, ORDERS_RAW_SCHEMA)


@pytest.fixture()
def small_splits(spark):
    """Files are split every 8 kB."""
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(k) for k in keys]
    for key, size in zip(keys, ("8192", "64")):
        spark.conf.set(key, size)
    yield
    for key, size in zip(keys, before):
        spark.conf.set(key, size)


def test_one_large_file_is_read_by_many_tasks(spark, scratch_dir, small_splits):
    from plantpulse.sources.csv import _marked_lines, read_feed_csv

    orders = _orders(spark, 5000)
    write_csv(orders.coalesce(1), f"{scratch_dir}/with")
    write_csv(orders.coalesce(1).drop("feed_offset", "ingested_at"), f"{scratch_dir}/without")
    blocks = _marked_lines(spark, f"{scratch_dir}/with").groupBy("block").agg({"odd": "count"}).count()
    assert blocks > 20
    want = sorted(map(tuple, orders.collect()), key=lambda r: r[9])
    got = sorted(map(tuple, read_csv(spark, f"{scratch_dir}/with", ORDERS_RAW_SCHEMA, na_tokens=[""]).collect()), key=lambda r: r[9])
    assert got == want
    # Without an arrival column, the places in the file give the same order.
    placed = sorted(map(tuple, read_feed_csv(spark, f"{scratch_dir}/without", ORDERS_RAW_SCHEMA).collect()), key=lambda r: r[9])
    assert [r[:9] for r in placed] == [r[:9] for r in want]
    assert len({r[9] for r in placed}) == len(want)


def test_a_value_longer_than_a_split(spark, scratch_dir, small_splits):
    long = "line\n" * 10_000
    with open(f"{scratch_dir}/long.csv", "w") as f:
        f.write(f'a,b\n1,x\n2,"{long}"\n3,"y\nz"\n4,w')
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    assert sorted(map(tuple, read_csv(spark, f"{scratch_dir}/long.csv", schema).collect())) == [(1, "x"), (2, long), (3, "y\nz"), (4, "w")]


def test_columns_go_by_each_files_own_header(spark, scratch_dir):
    orders = _orders(spark, 60)
    layouts = [NAMES, NAMES[::-1], ["source_note", *NAMES]]
    for k, names in enumerate(layouts):
        part = orders.where(orders.feed_offset % 3 == k).withColumn("source_note", F.lit('a, "note"'))
        write_csv(part.select(*names).coalesce(2), f"{scratch_dir}/{k}")
    got = read_csv(spark, [f"{scratch_dir}/{k}" for k in range(3)], ORDERS_RAW_SCHEMA, na_tokens=[""])
    assert sorted(map(tuple, got.collect()), key=lambda r: r[9]) == sorted(map(tuple, orders.collect()), key=lambda r: r[9])


def test_a_missing_column_stops_the_load(spark, scratch_dir):
    from plantpulse.sources.csv import read_feed_csv

    orders = _orders(spark, 5)
    write_csv(orders, f"{scratch_dir}/all")
    write_csv(orders.drop("quantity"), f"{scratch_dir}/some")
    write_csv(orders.drop("feed_offset"), f"{scratch_dir}/plain")
    with pytest.raises(ValueError, match="quantity"):
        read_csv(spark, [f"{scratch_dir}/all", f"{scratch_dir}/some"], ORDERS_RAW_SCHEMA)
    with pytest.raises(ValueError, match="feed_offset"):
        read_csv(spark, f"{scratch_dir}/plain", ORDERS_RAW_SCHEMA)
    with pytest.raises(ValueError, match="feed_offset"):
        read_feed_csv(spark, [f"{scratch_dir}/all", f"{scratch_dir}/plain"], ORDERS_RAW_SCHEMA)


def test_line_ends_file_names_and_short_records(spark, scratch_dir):
    from plantpulse.sources.csv import read_feed_csv

    # File names sort as they are written, not as addresses; made-up rows.
    for name, text in {"a b": "﻿key,value\r\n1,first\r\n\r\n2\r\n", "a!b": 'value,key\n"la\r\nst",1', "a+b": "key,value\n"}.items():
        with open(f"{scratch_dir}/{name}.csv", "w", newline="") as f:
            f.write(text)
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.StringType()), T.StructField("n", T.LongType())])
    rows = read_feed_csv(spark, scratch_dir, schema, arrival=["n"]).orderBy("n").collect()
    assert [(r.key, r.value) for r in rows] == [(1, "first"), (2, None), (1, "la\r\nst")]
