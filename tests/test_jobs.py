"""What jobs leave behind, and edge cases of readers and medians."""

from __future__ import annotations

import statistics

import pytest
from oracle import assert_same, data_dir, duck
from pyspark.sql import functions as F

from tessera.operators.ordering import cumulative_within
from tessera.operators.stats import exact_medians
from tessera.operators.maintenance import load_text
from tessera.plans import auction, sequences
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def open_auction(spark, tmp_path_factory):
    """The odd tables with every second lot still open for bids, which none of them is."""
    folder = str(tmp_path_factory.mktemp("auction"))
    for name in ("lots", "bids", "members", "commissions"):
        table = read_table(spark, data_dir("odd"), name)
        if name == "lots":
            table = table.withColumn("is_active", F.when(F.col("id") % 2 == 0, "active").otherwise(F.col("is_active")))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_auction_close_writes_its_tables(spark, open_auction, tmp_path):
    out = f"{tmp_path}/close"
    invoices = auction.auction_close(spark, open_auction, out)
    written = {n: spark.read.parquet(f"{out}/{n}") for n in ("validated_bids", "lots_settled", "invoices_for_buyers", "invoices_for_sellers")}
    assert written["invoices_for_buyers"].count() + written["invoices_for_sellers"].count() == invoices.count() > 0
    assert written["lots_settled"].count() == read_table(spark, open_auction, "lots").count()
    assert written["lots_settled"].filter("is_active = 'active'").isEmpty()
    assert_same(invoices, duck(open_auction), auction.AUCTION_CLOSE_SQL)


def test_bid_intake_writes_history_and_quarantine(spark, open_auction, tmp_path):
    out = f"{tmp_path}/intake"
    history = {r["id"] for r in auction.bid_intake(spark, open_auction, out).collect()}
    kept, refused = (spark.read.parquet(f"{out}/{n}") for n in ("bids_history", "bids_quarantine"))
    lots = {r["id"] for r in read_table(spark, open_auction, "lots").filter("is_active = 'active'").collect()}
    members = {r["id"] for r in read_table(spark, open_auction, "members").collect()}
    highest, accepted = {}, set()
    attempts = read_table(spark, open_auction, "bids").distinct().orderBy("id").collect()
    for r in attempts:
        if r["item_id"] in lots and r["who_try_to_buy"] in members and r["bid"] > highest.get(r["item_id"], 0):
            highest[r["item_id"]] = r["bid"]
            accepted.add(r["id"])
    assert accepted and {r["id"] for r in kept.collect()} == history == accepted
    assert {r["id"] for r in refused.collect()} == {r["id"] for r in attempts} - accepted


def test_registration_writes_members_and_quarantine(spark, tmp_path):
    judged = auction.member_registration(spark, data_dir("odd"), f"{tmp_path}/out")
    taken, refused = (spark.read.parquet(f"{tmp_path}/out/{n}") for n in ("members_accepted", "members_quarantine"))
    assert taken.count() == judged.filter("status = 'ok'").count() > 0
    assert taken.filter("buy_commission_id is null or sell_commission_id is null").isEmpty()
    assert_same(refused.select("id", "status"), duck(data_dir("odd")), f"SELECT id, status FROM ({auction.MEMBER_REGISTRATION_SQL}) WHERE status <> 'ok'")


def test_listing_intake_appends_lots_and_reports_the_rest(spark, tmp_path):
    judged = auction.lot_listing_intake(spark, data_dir("odd"), f"{tmp_path}/out")
    lots, refused = (spark.read.parquet(f"{tmp_path}/out/{n}") for n in ("lots", "lots_rejected"))
    assert lots.columns == read_table(spark, data_dir("odd"), "lots").columns
    assert lots.count() == lots.filter("is_active = 'active' and winner_id = 1 and hammer_price = 0").count() > 0
    assert lots.count() + refused.count() == judged.count()


def test_journal_is_written_in_order(spark, tmp_path):
    journal = sequences.gesture_journal(spark, data_dir("sf0.001"), f"{tmp_path}/journal")
    lines = [line for part in sorted((tmp_path / "journal").glob("part-*")) for line in part.read_text(encoding="utf-8").splitlines()]
    assert lines == [r["label"] for r in journal.orderBy("user_id", "seq").collect()]


def test_loading_text_counts_rows_that_do_not_parse(spark, tmp_path):
    raw = spark.createDataFrame([("1", "7"), ("x", ""), ("3", None), ("y", "z")], "id string, n string")
    rows, report = load_text(raw, [("id", "bigint"), ("n", "int")], {"n": 1}, f"{tmp_path}/load")
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, 7), (3, 1), (None, 1), (None, 1)]
    assert tuple(report.first()) == (4, 2)


def test_medians_of_mostly_equal_values(spark):
    values = {"hot": [0.0] * 4900 + [float(i) for i in range(100)], "even": [1.0, 2.0, 2.0, 9.0], "split": [1.0, 1.0, 4.0, 4.0], "one": [7.0]}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("none", None), ("one", None)]
    found = {r["k"]: r["median"] for r in exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()}
    assert found == {k: statistics.median(v) for k, v in values.items()}


def test_numbering_keeps_large_keys_beside_nulls(spark):
    big = (1 << 60) + 1
    rows = [(k, i) for i in range(3000) for k in (None, big, big + 1)]
    table = spark.createDataFrame(rows, "k long, v long").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = cumulative_within(table, ["k"], [F.col("v").asc()], {"total": "v"}).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(((r["k"] or 0), r["v"], r["position"], r["total"]) for r in found) == sorted(
        ((k or 0), v, v + 1, v * (v + 1) // 2) for k, v in rows)
