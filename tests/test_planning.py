"""Revisions of published KPIs, id sketches and repaired feeds against plain recomputation."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from plantpulse.plans import jobs, layers, revisions, supply_base
from plantpulse.sources import feeds
from tests.compare import same_rows
from tests.fixtures import deliveries_df, orders_df


def _publications(o, d) -> list[date]:
    landed = o.select("ingested_at").union(d.select("ingested_at")).select(F.add_months(F.trunc("ingested_at", "month"), 1)).distinct()
    return sorted(r[0] for r in landed.collect())


def _revisions(o, d) -> list[tuple]:
    """Every publication computed in full and compared with the one before."""
    shown: dict[date, tuple] = {}
    found: list[tuple] = []
    for published_on in _publications(o, d):
        before = F.col("ingested_at") < F.lit(str(published_on)).cast("timestamp_ntz")
        kpi = {r[0]: tuple(r[1:]) for r in layers.daily_kpi(layers.prepared_from_raw(o.where(before), d.where(before))).collect()}
        for day in sorted({*shown, *kpi}):
            figures = kpi.get(day, (0, 0, None, None))
            if shown.get(day) != figures:
                found.append((day, 1 + sum(f[0] == day for f in found), published_on, *figures))
                shown[day] = figures
    return sorted(found, key=lambda r: r[:2])


def test_revisions_equal_full_publications(spark, odd):
    o, d = feeds.read_orders_raw(spark, odd), feeds.read_deliveries_raw(spark, odd)
    want = _revisions(o, d)
    assert max(r[1] for r in want) > 3
    assert list(map(tuple, revisions.kpi_revision_history(o, d).collect())) == want


def test_a_day_that_loses_its_orders_and_gets_one_back(spark):
    def landing(month: int):
        return F.lit(f"2024-{month:02}-05 00:00:00").cast("timestamp_ntz")

    # offset, order_id, supplier_id, order_date, expected_delivery_date, quantity, status; made-up orders
    rows = [(1, "A", "S", "2024-01-01 08:00:00", "2024-01-05", 10, "Open"), (2, "A", "S", "2024-01-01 08:00:00", "2024-01-05", -1, "Open"), (3, "A", "S", "2024-01-01 08:00:00", "2024-01-05", 5, "Open")]
    o = orders_df(spark, rows).withColumn("ingested_at", F.when(F.col("feed_offset") == 1, landing(1)).when(F.col("feed_offset") == 2, landing(3)).otherwise(landing(7)))
    d = deliveries_df(spark, [(1, "d", "A", "2024-01-04 10:00:00", 5, "Late")]).withColumn("ingested_at", landing(5))
    found = [tuple(r)[1:] for r in revisions.kpi_revision_history(o, d).collect()]
    assert found == [(1, date(2024, 2, 1), 1, 0, 0.0, None), (2, date(2024, 4, 1), 0, 0, None, None), (3, date(2024, 8, 1), 1, 1, 1.0, -1.0)]
    assert revisions.kpi_revision_history(o.limit(0), d).count() == 0


def test_revisions_join_orders_and_deliveries_once(spark, small, capsys):
    revisions.kpi_revision_history(feeds.read_orders_raw(spark, small), feeds.read_deliveries_raw(spark, small)).explain()
    # Every further join sorts all orders once more within the same task.
    assert capsys.readouterr().out.count("Join ") == 1


def test_sketches_of_many_ids_stay_close(spark):
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 40).cast("int")).cast("timestamp_ntz")
    orders = spark.range(400_000).select(day.alias("order_date"), (F.col("id") % 90_001).cast("string").alias("supplier_id"), F.lit(None).cast("string").alias("material_id"))
    last = supply_base.active_in_period(supply_base.daily_id_sketches(orders)).orderBy(F.desc("date")).first()
    exact = orders.where("order_date > '2024-01-10'").select("supplier_id").distinct().count()
    assert last["total_orders"] == 300_000 and last["active_materials"] == 0
    assert abs(last["active_suppliers"] / exact - 1) < 0.05


def test_repaired_feeds(spark, scratch_dir):
    o = orders_df(spark, [(i, oid, sup, "2024-01-01 08:00:00", "2024-01-05", 1, "Open") for i, (oid, sup) in enumerate([("A", "s1 "), ("B", "S1"), ("b", "S9"), ("C", None)])])
    d = deliveries_df(spark, [(i, f"d{i}", oid, "2024-01-04 10:00:00", 5, "Late") for i, oid in enumerate(["a", "\tA", "B ", None, "A"])])
    plants = spark.createDataFrame([("PLT01",)], "plant_id string")
    suppliers = spark.createDataFrame([("S1",), ("S2",)], "supplier_id string")
    materials = spark.createDataFrame([("mat00001",), ("MAT00001 ",)], "material_id string")
    known = {"plant_id": plants, "supplier_id": suppliers, "material_id": materials}
    ids = jobs.key_repair_job(o, d, known, f"{scratch_dir}/orders", f"{scratch_dir}/deliveries")
    assert {tuple(r) for r in ids.collect()} == {
        ("order_id", "a", "A", 1, 1), ("order_id", "\tA", "A", 1, 1), ("order_id", "B ", None, 2, 1),
        ("supplier_id", "s1 ", "S1", 1, 1), ("supplier_id", "S9", None, 0, 1), ("material_id", "MAT00001", None, 2, 4),
    }
    fixed = spark.read.schema(feeds.ORDERS_RAW_SCHEMA).parquet(f"{scratch_dir}/orders")
    assert same_rows(fixed, o.withColumn("supplier_id", F.regexp_replace("supplier_id", "^s1 $", "S1")))
    fixed = spark.read.schema(feeds.DELIVERIES_RAW_SCHEMA).parquet(f"{scratch_dir}/deliveries")
    assert [r.order_id for r in fixed.orderBy("feed_offset").collect()] == ["A", "A", "B ", None, "A"]
    assert fixed.columns == d.columns and isinstance(fixed.first()["ingested_at"], datetime)
