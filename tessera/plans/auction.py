"""Auction jobs over the tables of one folder.

Each public function takes ``(spark, folder)`` and returns a lazy DataFrame; ``*_SQL``
constants state the same results in plain SQL over the tables (used by the tests).
Jobs that leave tables behind take the place to write to; it must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import auction as ops
from tessera.operators import maintenance
from tessera.session import cut_lineage, scratch_dir
from tessera.sources.tables import Tables, save_table


def buyer_invoices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Invoice per buyer of stored sold lots (no settlement step), written to ``out``."""
    t = Tables(spark, folder)
    return save_table(ops.buyer_invoices(t.lots, t.members, t.commissions), out or scratch_dir(spark, "buyer-invoices"))


BUYER_INVOICES_SQL = """
WITH sold AS (SELECT * FROM lots WHERE is_active = 'sold' AND winner_id > 1),
agg AS (
  SELECT winner_id AS buyer_id, sum(coalesce(hammer_price, 0)) AS total,
         to_json(list({'item_id': id, 'title': title, 'price': hammer_price} ORDER BY id)) AS lines_json
  FROM sold GROUP BY winner_id)
SELECT a.buyer_id,
       CAST(round(round(a.total * (100 + c.rate) * 0.01, 2), 0) AS BIGINT) AS to_pay,
       a.lines_json, 'NOT' AS is_paid
FROM agg a JOIN members m ON m.id = a.buyer_id
LEFT JOIN commissions c ON c.id = m.buy_commission_id
"""


def seller_invoices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Invoice per seller of stored sold lots, less the seller's commission, written to ``out``."""
    t = Tables(spark, folder)
    return save_table(ops.seller_invoices(t.lots, t.members, t.commissions), out or scratch_dir(spark, "seller-invoices"))


SELLER_INVOICES_SQL = """
WITH sold AS (SELECT * FROM lots WHERE is_active = 'sold' AND seller_id > 1),
agg AS (
  SELECT seller_id, sum(coalesce(hammer_price, 0)) AS total,
         to_json(list({'item_id': id, 'title': title, 'price': hammer_price} ORDER BY id)) AS lines_json
  FROM sold GROUP BY seller_id)
SELECT a.seller_id,
       CAST(round(round(a.total * (100 - c.rate) * 0.01, 2), 0) AS BIGINT) AS to_pay,
       a.lines_json, 'NOT' AS is_paid
FROM agg a JOIN members m ON m.id = a.seller_id
LEFT JOIN commissions c ON c.id = m.sell_commission_id
"""


def invoice_lines_json(spark: SparkSession, folder: str) -> DataFrame:
    """JSON invoice lines per buyer of sold lots."""
    return ops.invoice_lines_json(Tables(spark, folder).lots)


INVOICE_LINES_JSON_SQL = """
SELECT winner_id AS buyer_id, count(*) AS line_count,
       to_json(list({'item_id': id, 'title': title, 'price': hammer_price} ORDER BY id)) AS lines_json
FROM lots WHERE is_active = 'sold' AND winner_id > 1 GROUP BY winner_id
"""


def last_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent stored bid of every lot."""
    t = Tables(spark, folder)
    return ops.last_bid(t.lots, t.bids)


LAST_BID_SQL = """
WITH b AS (SELECT DISTINCT * FROM bids WHERE created_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY created_at DESC, id DESC) AS rn FROM b)
SELECT l.id AS item_id, r.id AS bid_id, r.bid, r.who_try_to_buy AS bidder_id
FROM lots l LEFT JOIN r ON r.item_id = l.id AND r.rn = 1
"""


def validate_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every distinct bid attempt in arrival order."""
    t = Tables(spark, folder)
    return ops.validate_bids(t.bids, t.lots, t.members)


VALIDATE_BIDS_SQL = """
WITH a AS (SELECT DISTINCT * FROM bids),
j AS (
  SELECT a.*, l.is_active AS lot_state, (m.id IS NOT NULL) AS known
  FROM a LEFT JOIN lots l ON l.id = a.item_id LEFT JOIN members m ON m.id = a.who_try_to_buy),
p AS (
  SELECT *, max(CASE WHEN lot_state = 'active' AND known THEN bid END)
            OVER (PARTITION BY item_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM j)
SELECT id, item_id, who_try_to_buy, bid, created_at,
  CASE WHEN lot_state IS NULL OR lot_state <> 'active' THEN 'trading closed'
       WHEN NOT known THEN 'unknown bidder'
       WHEN bid <= 0 OR (prior IS NOT NULL AND bid <= prior) THEN 'invalid value of bid'
       ELSE 'ok' END AS status
FROM p
"""


def bid_intake(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Take the bid log as incoming attempts; returns the accepted bid history.

    Writes accepted attempts to ``bids_history`` and rejected ones with their status to
    ``bids_quarantine`` below ``out_folder``, by default a new folder in shared scratch
    storage. Repeated deliveries of an id are judged once."""
    out = out_folder or scratch_dir(spark, "bid-intake")
    validated = cut_lineage(validate_bids(spark, folder))
    ops.rejected_bids(validated).write.parquet(f"{out}/bids_quarantine")
    return save_table(ops.accepted_bids(validated), f"{out}/bids_history")


BID_INTAKE_SQL = f"""
SELECT id, item_id, who_try_to_buy, bid, created_at FROM ({VALIDATE_BIDS_SQL}) v WHERE status = 'ok'
"""


def settle_lots(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Settlement of active lots against every stored bid; the new lots table goes to ``out``."""
    t = Tables(spark, folder)
    return save_table(ops.settle_lots(t.lots, t.bids), out or scratch_dir(spark, "lots-settled")).select("id", "is_active", "winner_id", "hammer_price")


SETTLE_LOTS_SQL = f"""
WITH lb AS ({LAST_BID_SQL})
SELECT l.id,
  CASE WHEN l.is_active = 'active' AND lb.bid_id IS NOT NULL THEN 'sold'
       WHEN l.is_active = 'active' THEN 'unsold' ELSE l.is_active END AS is_active,
  CASE WHEN l.is_active = 'active' AND lb.bid_id IS NOT NULL THEN lb.bidder_id
       WHEN l.is_active = 'active' THEN 1 ELSE l.winner_id END AS winner_id,
  CASE WHEN l.is_active = 'active' AND lb.bid_id IS NOT NULL THEN lb.bid
       WHEN l.is_active = 'active' THEN 0.00 ELSE l.hammer_price END AS hammer_price
FROM lots l LEFT JOIN lb ON lb.item_id = l.id
"""


def auction_close(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Validate all bids, settle active lots on accepted bids, invoice buyers and sellers.

    Writes ``validated_bids``, ``lots_settled``, ``invoices_for_buyers`` and
    ``invoices_for_sellers`` below ``out_folder``, by default a new folder in shared scratch
    storage, and returns all invoices. Each table is made once and read by the next step."""
    t = Tables(spark, folder)
    out = out_folder or scratch_dir(spark, "auction-close")
    validated = save_table(ops.validate_bids(t.bids, t.lots, t.members), f"{out}/validated_bids")
    settled = save_table(ops.settle_lots(t.lots, ops.accepted_bids(validated)), f"{out}/lots_settled")
    buyers = save_table(ops.buyer_invoices(settled, t.members, t.commissions), f"{out}/invoices_for_buyers")
    sellers = save_table(ops.seller_invoices(settled, t.members, t.commissions), f"{out}/invoices_for_sellers")
    return (buyers.select(F.lit("buyer").alias("party_role"), F.col("buyer_id").alias("party_id"), "to_pay", "lines_json", "is_paid")
            .unionByName(sellers.select(F.lit("seller").alias("party_role"), F.col("seller_id").alias("party_id"),
                                        "to_pay", "lines_json", "is_paid")))


AUCTION_CLOSE_SQL = f"""
WITH v AS ({VALIDATE_BIDS_SQL}),
acc AS (SELECT * FROM v WHERE status = 'ok' AND created_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY created_at DESC, id DESC) AS rn FROM acc),
settled AS (
  SELECT l.id, l.title, l.seller_id,
    CASE WHEN l.is_active = 'active' AND r.id IS NOT NULL THEN 'sold'
         WHEN l.is_active = 'active' THEN 'unsold' ELSE l.is_active END AS is_active,
    CASE WHEN l.is_active = 'active' AND r.id IS NOT NULL THEN r.who_try_to_buy
         WHEN l.is_active = 'active' THEN 1 ELSE l.winner_id END AS winner_id,
    CASE WHEN l.is_active = 'active' AND r.id IS NOT NULL THEN r.bid
         WHEN l.is_active = 'active' THEN 0.00 ELSE l.hammer_price END AS hammer_price
  FROM lots l LEFT JOIN r ON r.item_id = l.id AND r.rn = 1),
parties AS (
  SELECT 'buyer' AS party_role, winner_id AS party_id, id, title, hammer_price FROM settled
  WHERE is_active = 'sold' AND winner_id > 1
  UNION ALL
  SELECT 'seller', seller_id, id, title, hammer_price FROM settled WHERE is_active = 'sold' AND seller_id > 1),
agg AS (
  SELECT party_role, party_id, sum(coalesce(hammer_price, 0)) AS total,
         to_json(list({{'item_id': id, 'title': title, 'price': hammer_price}} ORDER BY id)) AS lines_json
  FROM parties GROUP BY party_role, party_id)
SELECT a.party_role, a.party_id,
  CAST(round(round(a.total * (CASE WHEN a.party_role = 'buyer' THEN 100 + c.rate ELSE 100 - c.rate END) * 0.01, 2), 0)
       AS BIGINT) AS to_pay,
  a.lines_json, 'NOT' AS is_paid
FROM agg a JOIN members m ON m.id = a.party_id
LEFT JOIN commissions c
  ON c.id = CASE WHEN a.party_role = 'buyer' THEN m.buy_commission_id ELSE m.sell_commission_id END
"""


def lot_details(spark: SparkSession, folder: str) -> DataFrame:
    """Lots with auction name and date, catalog name, condition and restriction."""
    t = Tables(spark, folder)
    return ops.lot_details(t.lots, t.auctions, t.catalogs).select(
        "id", "title", "is_active", "estimate", "auction_name", "day_of_auction", "catalog_name",
        "item_condition", "restriction_id")


LOT_DETAILS_SQL = """
SELECT l.id, l.title, l.is_active, l.estimate, a.name AS auction_name, a.day_of_auction,
       c.name AS catalog_name, l.item_condition, l.restriction_id
FROM lots l JOIN auctions a ON a.id = l.auction_id JOIN catalogs c ON c.id = l.catalog_id
"""


def sold_lots(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.sold_lots(t.lots, t.auctions, t.catalogs)


SOLD_LOTS_SQL = """
SELECT l.id, l.title, a.name AS auction_name, a.day_of_auction, c.name AS catalog_name,
       l.hammer_price, l.winner_id
FROM lots l JOIN auctions a ON a.id = l.auction_id JOIN catalogs c ON c.id = l.catalog_id
WHERE l.is_active = 'sold'
"""


def top_lots(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.top_lots(t.lots, t.auctions, t.catalogs, n=5)


TOP_LOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hammer_price DESC, id) AS INTEGER) AS rank,
       id, title, hammer_price, auction_name, catalog_name
FROM ({SOLD_LOTS_SQL}) s WHERE hammer_price IS NOT NULL
ORDER BY hammer_price DESC, id LIMIT 5
"""


def lot_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.lot_catalogue(t.lots, t.auctions, t.catalogs)


LOT_CATALOGUE_SQL = f"""
SELECT row_number() OVER (ORDER BY day_of_auction DESC, catalog_name, id) AS position,
       id, auction_name, day_of_auction, catalog_name, title
FROM ({LOT_DETAILS_SQL}) d
"""


def lot_comment_thread(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.lot_comment_thread(t.lot_comments, t.members)


LOT_COMMENT_THREAD_SQL = """
SELECT c.item_id, c.id, c.created_at, m.name AS author_name, c.comment,
       CAST(row_number() OVER (PARTITION BY c.item_id ORDER BY c.created_at DESC, c.id DESC) AS INTEGER) AS position
FROM lot_comments c JOIN members m ON m.id = c.who_comments
"""


def lot_bid_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.lot_bid_history(t.bids, t.members)


LOT_BID_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT * FROM bids)
SELECT b.item_id, b.id, b.bid, b.created_at, b.who_try_to_buy AS bidder_id, m.name AS bidder_name,
       CAST(row_number() OVER (PARTITION BY b.item_id ORDER BY b.created_at DESC NULLS LAST, b.id DESC)
            AS INTEGER) AS position
FROM b LEFT JOIN members m ON m.id = b.who_try_to_buy
"""


def latest_auction_lots(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.latest_auction_lots(t.lots, t.auctions)


LATEST_AUCTION_LOTS_SQL = """
SELECT id, title, catalog_id, is_active FROM lots
WHERE auction_id = (SELECT id FROM auctions ORDER BY day_of_auction DESC, id LIMIT 1)
"""


def lot_photo_list(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lot_photo_list(Tables(spark, folder).lots)


LOT_PHOTO_LIST_SQL = """
SELECT item_id, filename FROM (SELECT id AS item_id, unnest(photo_files) AS filename FROM lots)
WHERE filename IS NOT NULL
"""


def lot_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.lot_counts(t.lots, t.auctions, t.catalogs)


LOT_COUNTS_SQL = """
SELECT 'catalog' AS grouping, c.name, count(*) AS lots FROM lots l JOIN catalogs c ON c.id = l.catalog_id
GROUP BY c.name
UNION ALL
SELECT 'auction', a.name, count(*) FROM lots l JOIN auctions a ON a.id = l.auction_id GROUP BY a.name
"""


def trading_parties(spark: SparkSession, folder: str) -> DataFrame:
    return ops.trading_parties(Tables(spark, folder).lots)


TRADING_PARTIES_SQL = """
SELECT DISTINCT 'buyer' AS side, winner_id AS member_id FROM lots
WHERE is_active = 'sold' AND winner_id IS NOT NULL AND winner_id <> 1
UNION ALL
SELECT DISTINCT 'seller', seller_id FROM lots
WHERE is_active = 'sold' AND seller_id IS NOT NULL AND seller_id <> 1
"""


def buyer_statement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.buyer_statement(t.lots, t.members, t.auctions, t.catalogs, t.commissions)


BUYER_STATEMENT_SQL = """
SELECT l.id, l.winner_id AS buyer_id, m.name, m.phone, m.e_mail, a.name AS auction_name,
       c.name AS catalog_name, l.hammer_price, r.rate AS buy_rate
FROM lots l JOIN members m ON m.id = l.winner_id
LEFT JOIN auctions a ON a.id = l.auction_id LEFT JOIN catalogs c ON c.id = l.catalog_id
LEFT JOIN commissions r ON r.id = m.buy_commission_id
WHERE l.is_active = 'sold'
"""


def seller_statement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.seller_statement(t.lots, t.members, t.auctions, t.catalogs, t.commissions)


SELLER_STATEMENT_SQL = """
SELECT l.id, l.seller_id, m.name, m.phone, m.e_mail, a.name AS auction_name,
       c.name AS catalog_name, l.hammer_price, r.rate AS sell_rate
FROM lots l JOIN members m ON m.id = l.seller_id
LEFT JOIN auctions a ON a.id = l.auction_id LEFT JOIN catalogs c ON c.id = l.catalog_id
LEFT JOIN commissions r ON r.id = m.sell_commission_id
WHERE l.is_active = 'sold'
"""


def lot_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.lot_activity_summary(t.lots, t.bids, t.lot_comments)


LOT_ACTIVITY_SUMMARY_SQL = """
WITH b AS (SELECT item_id, count(*) AS bids, count(DISTINCT who_try_to_buy) AS bidders, max(bid) AS max_bid
           FROM (SELECT DISTINCT * FROM bids) GROUP BY item_id),
c AS (SELECT item_id, count(*) AS comments FROM lot_comments GROUP BY item_id)
SELECT l.id, coalesce(b.bids, 0) AS bids, coalesce(b.bidders, 0) AS bidders, b.max_bid,
       coalesce(c.comments, 0) AS comments
FROM lots l LEFT JOIN b ON b.item_id = l.id LEFT JOIN c ON c.item_id = l.id
"""


def capped_photo_sample(spark: SparkSession, folder: str) -> DataFrame:
    """At most 35,000 lot photo files, chosen by a seeded hash (all of them if fewer)."""
    from tessera.operators.splits import capped_sample

    photos = ops.lot_photo_list(Tables(spark, folder).lots).distinct()
    return capped_sample(photos, "filename", n=35000, seed=42).select("item_id", "filename")


CAPPED_SAMPLE_SQL = f"""
SELECT item_id, filename FROM (SELECT DISTINCT * FROM ({LOT_PHOTO_LIST_SQL}))
ORDER BY md5('42:' || filename), filename LIMIT 35000
"""


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the auction schema's keys, uniqueness, domains and references."""
    t = Tables(spark, folder)
    return maintenance.audit_auction(t)


def member_registration(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Status of every member row taken as a registration request.

    Writes accepted users with their profiles to ``members_accepted`` and the others with their
    status to ``members_quarantine`` below ``out_folder``, by default a new folder in shared
    scratch storage."""
    out = out_folder or scratch_dir(spark, "registration")
    judged = cut_lineage(maintenance.register_members(Tables(spark, folder).members))
    judged.where("status = 'ok'").drop("status").write.parquet(f"{out}/members_accepted")
    judged.where("status <> 'ok'").write.parquet(f"{out}/members_quarantine")
    return judged.select("id", "e_mail_key", "status")


def lot_listing_intake(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Status of every lots row taken as a new listing request.

    Appends the accepted lots to the table ``lots`` below ``out_folder``, by default a new folder
    in shared scratch storage, and writes the others with their status to ``lots_rejected``."""
    t = Tables(spark, folder)
    out = out_folder or scratch_dir(spark, "listing-intake")
    judged = save_table(maintenance.judge_lots(t.lots, t.members, t.auctions, t.catalogs), f"{out}/lots_judged")
    judged.where("status = 'ok'").drop("status").write.mode("append").parquet(f"{out}/lots")
    judged.where("status <> 'ok'").select("id", "status").write.parquet(f"{out}/lots_rejected")
    return judged.select("id", "status", *[F.when(F.col("status") == "ok", F.col(c)).alias(c) for c in maintenance.OPENING_STATE])


MEMBER_REGISTRATION_SQL = """
WITH r AS (
  SELECT id, lower(trim(e_mail)) AS e_mail_key,
    CASE WHEN e_mail IS NULL OR trim(e_mail) = '' OR passwd IS NULL OR trim(passwd) = '' OR name IS NULL
              OR trim(name) = '' OR birthday IS NULL OR address IS NULL OR trim(address) = '' THEN 'missing field'
         WHEN NOT coalesce(CASE WHEN json_valid(address) THEN json_type(address) = 'OBJECT' ELSE false END, false)
              THEN 'invalid address'
    END AS pre
  FROM members),
f AS (SELECT e_mail_key, min(id) AS first_id FROM r WHERE pre IS NULL GROUP BY 1)
SELECT r.id, r.e_mail_key,
  CASE WHEN r.pre IS NOT NULL THEN r.pre WHEN r.id <> f.first_id THEN 'duplicate e-mail' ELSE 'ok' END AS status
FROM r LEFT JOIN f ON f.e_mail_key = r.e_mail_key
"""

LOT_LISTING_INTAKE_SQL = """
SELECT l.id, s.status,
  CASE WHEN s.status = 'ok' THEN 'active' END AS is_active,
  CASE WHEN s.status = 'ok' THEN 1 END AS winner_id,
  CASE WHEN s.status = 'ok' THEN 0.00 END AS hammer_price
FROM lots l, LATERAL (SELECT CASE
    WHEN l.seller_id NOT IN (SELECT id FROM members) THEN 'unknown seller'
    WHEN l.auction_id NOT IN (SELECT id FROM auctions) THEN 'unknown auction'
    WHEN l.catalog_id NOT IN (SELECT id FROM catalogs) THEN 'unknown catalog'
    WHEN NOT coalesce(l.item_condition BETWEEN 1 AND 5, false) THEN 'invalid condition'
    WHEN NOT coalesce(l.restriction_id BETWEEN 1 AND 3, false) THEN 'invalid restriction'
    ELSE 'ok' END AS status) s
"""


def _pk_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'pk' AS check_name, CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 "
            f"THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT id, count(*) AS n FROM {table} GROUP BY id)")


def _fk_sql(child: str, col: str, parent: str) -> str:
    return (f"SELECT '{child}', 'fk_{col}', count(*) FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.id = c.{col})")


AUDIT_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [_pk_sql(t) for t in ("members", "commissions", "auctions", "catalogs", "lots", "bids", "lot_comments")]
    + ["SELECT 'members', 'unique_e_mail', coalesce(sum(n), 0) FROM (SELECT lower(trim(e_mail)) AS k, count(*) AS n "
       "FROM members WHERE e_mail IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"]
    + [f"SELECT '{t}', 'unique_name', coalesce(sum(n), 0) FROM (SELECT name, count(*) AS n FROM {t} "
       f"WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)" for t in ("auctions", "catalogs")]
    + ["SELECT 'lots', 'status_domain', count(*) FROM lots WHERE is_active IS NULL OR is_active NOT IN "
       "('active', 'sold', 'unsold', 'cancel')"]
    + [_fk_sql(c, col, p) for c, col, p in (
        ("lots", "seller_id", "members"), ("lots", "winner_id", "members"), ("lots", "auction_id", "auctions"),
        ("lots", "catalog_id", "catalogs"), ("bids", "item_id", "lots"), ("bids", "who_try_to_buy", "members"),
        ("lot_comments", "item_id", "lots"), ("lot_comments", "who_comments", "members"),
        ("members", "buy_commission_id", "commissions"), ("members", "sell_commission_id", "commissions"))]
    + ["SELECT 'bids', 'positive_bid', count(*) FROM bids WHERE bid <= 0"])
