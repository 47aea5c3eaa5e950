"""Auction house: lot reports, bid validation, settlement, statements and invoices.

Every function takes DataFrames of the auction tables (``lots``, ``bids``, ``members``,
``auctions``, ``catalogs``, ``commissions``, ``lot_comments``) and returns a DataFrame.
Member 1 is a placeholder meaning "nobody" and never gets an invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import number_within

PLACEHOLDER_MEMBER = 1
SOLD = "sold"
ACTIVE = "active"
LOT_STATES = ("active", "sold", "unsold", "cancel")

# Bid ids are dense and ascend with arrival. A block of 2**20 consecutive ids bounds how
# many attempts one window task sees, however hot a lot is.
DEFAULT_ID_BLOCK_BITS = 20


def distinct_bids(bids: DataFrame) -> DataFrame:
    """One row per bid id: repeated deliveries of the same bid are identical copies."""
    return bids.dropDuplicates(["id"])


def last_bid(lots: DataFrame, bids: DataFrame) -> DataFrame:
    """Amount and bidder of each lot's most recent bid (not its highest).

    Candidates have a non-NULL ``created_at``; the latest wins, ties to the larger bid id.
    ``max_by`` aggregates partially on the map side, so a lot with very many bids costs one
    small partial row per task before the shuffle. Identical repeated deliveries cannot
    change a ``max_by``, so no de-duplication shuffle is needed.
    """
    latest = (bids.where(F.col("created_at").isNotNull())
              .groupBy("item_id")
              .agg(F.max_by(F.struct(F.col("id").alias("bid_id"), "bid",
                                     F.col("who_try_to_buy").alias("bidder_id")),
                            F.struct("created_at", "id")).alias("l")))
    return (lots.select(F.col("id").alias("item_id"))
            .join(latest, "item_id", "left")
            .select("item_id", "l.bid_id", "l.bid", "l.bidder_id"))


def validate_bids(bids: DataFrame, lots: DataFrame, members: DataFrame,
                  id_block_bits: int = DEFAULT_ID_BLOCK_BITS) -> DataFrame:
    """Judge every bid attempt (one per distinct id) as if processed in ascending id order.

    First match wins: ``trading closed`` (unknown lot or lot not exactly ``active``),
    ``unknown bidder``, ``invalid value of bid`` (``<= 0`` or not above the highest earlier
    accepted bid on the lot), otherwise ``ok``.

    The sequential rule is computed without a sequential scan: a rejected positive attempt
    never exceeds the accepted maximum before it, so the highest earlier *accepted* bid equals
    the highest earlier *eligible* bid (active lot, known bidder). That running maximum is a
    two-level prefix max: within blocks of consecutive ids per lot, then across the block
    maxima of the lot, so no task ever holds more than one id block of a hot lot.
    """
    attempts = distinct_bids(bids)
    status = lots.select(F.col("id").alias("__lot"), F.col("is_active").alias("__lot_state"))
    known = members.select(F.col("id").alias("__member"), F.lit(True).alias("__known"))
    a = (attempts
         .join(status, attempts.item_id == status["__lot"], "left")
         .join(known, attempts.who_try_to_buy == known["__member"], "left")
         .withColumn("__eligible", (F.col("__lot_state") == F.lit(ACTIVE)) & F.col("__known").isNotNull())
         .withColumn("__blk", F.shiftright("id", id_block_bits)))
    eligible_bid = F.when(F.col("__eligible"), F.col("bid"))
    within = Window.partitionBy("item_id", "__blk").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    a = a.withColumn("__in_block", F.max(eligible_bid).over(within))
    blocks = (a.groupBy("item_id", "__blk").agg(F.max(eligible_bid).alias("__blk_max")))
    earlier = Window.partitionBy("item_id").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("item_id").alias("__b_item"), F.col("__blk").alias("__b_blk"),
                           F.max("__blk_max").over(earlier).alias("__before"))
    a = a.join(blocks, (a.item_id == blocks["__b_item"]) & (a["__blk"] == blocks["__b_blk"]), "left")
    prior = F.greatest(F.col("__in_block"), F.col("__before"))
    verdict = (F.when(F.col("__lot_state").isNull() | (F.col("__lot_state") != F.lit(ACTIVE)), F.lit("trading closed"))
               .when(F.col("__known").isNull(), F.lit("unknown bidder"))
               .when((F.col("bid") <= 0) | (prior.isNotNull() & (F.col("bid") <= prior)), F.lit("invalid value of bid"))
               .otherwise(F.lit("ok")))
    return a.select("id", "item_id", "who_try_to_buy", "bid", "created_at", verdict.alias("status"))


def accepted_bids(validated: DataFrame) -> DataFrame:
    """The new bid history: attempts judged ``ok``, stored fields unchanged."""
    return validated.where(F.col("status") == "ok").drop("status")


def rejected_bids(validated: DataFrame) -> DataFrame:
    """The quarantine: attempts not judged ``ok``, with their reason."""
    return validated.where(F.col("status") != "ok")


def settle_lots(lots: DataFrame, bids: DataFrame) -> DataFrame:
    """New lots snapshot: an ``active`` lot becomes ``sold`` to its last bidder at that bid,
    or ``unsold`` to member 1 at 0.00 without bids; other lots are unchanged. Idempotent."""
    lb = last_bid(lots, bids).withColumnRenamed("item_id", "__item")
    j = lots.join(lb, lots.id == lb["__item"], "left")
    active = F.col("is_active") == F.lit(ACTIVE)
    has_bid = F.col("bid_id").isNotNull()
    zero = F.lit(0).cast("decimal(11,2)")
    settled = {
        "is_active": F.when(active & has_bid, F.lit(SOLD)).when(active, F.lit("unsold")).otherwise(F.col("is_active")),
        "winner_id": F.when(active & has_bid, F.col("bidder_id")).when(active, F.lit(PLACEHOLDER_MEMBER).cast("long"))
                      .otherwise(F.col("winner_id")),
        "hammer_price": F.when(active & has_bid, F.col("bid").cast("decimal(11,2)")).when(active, zero)
                         .otherwise(F.col("hammer_price")),
    }
    return j.withColumns(settled).select(*lots.columns)


def lot_details(lots: DataFrame, auctions: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Lots joined (inner) to their auction and catalog; lots with unknown references drop out."""
    a = auctions.select(F.col("id").alias("__auction"), F.col("name").alias("auction_name"), "day_of_auction")
    c = catalogs.select(F.col("id").alias("__catalog"), F.col("name").alias("catalog_name"))
    return (lots.join(a, lots.auction_id == a["__auction"], "inner")
            .join(F.broadcast(c), lots.catalog_id == c["__catalog"], "inner")
            .select("id", "title", "is_active", "estimate", "auction_name", "day_of_auction",
                    "catalog_name", "item_condition", "restriction_id", "hammer_price", "winner_id"))


def sold_lots(lots: DataFrame, auctions: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Sold lots (status exactly ``sold``) with auction, catalog, price and winner."""
    return (lot_details(lots.where(F.col("is_active") == F.lit(SOLD)), auctions, catalogs)
            .select("id", "title", "auction_name", "day_of_auction", "catalog_name", "hammer_price", "winner_id"))


def top_lots(lots: DataFrame, auctions: DataFrame, catalogs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-priced sold lots, ties to the smaller lot id (a top-k: Spark plans a
    per-partition top-n followed by a merge of at most ``n`` rows per partition)."""
    best = (sold_lots(lots, auctions, catalogs).where(F.col("hammer_price").isNotNull())
            .orderBy(F.col("hammer_price").desc(), F.col("id").asc()).limit(n))
    rank = F.row_number().over(Window.orderBy(F.col("hammer_price").desc(), F.col("id").asc()))
    return best.select(rank.cast("int").alias("rank"), "id", "title", "hammer_price", "auction_name", "catalog_name")


def lot_catalogue(lots: DataFrame, auctions: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Printed catalogue order: auction date newest first, catalog name, lot id."""
    details = lot_details(lots, auctions, catalogs).select(
        "id", "auction_name", "day_of_auction", "catalog_name", "title")
    order = [F.col("day_of_auction").desc(), F.col("catalog_name").asc(), F.col("id").asc()]
    return number_within(details, [], order, out="position").select(
        "position", "id", "auction_name", "day_of_auction", "catalog_name", "title")


def lot_comment_thread(comments: DataFrame, members: DataFrame) -> DataFrame:
    """Comments by known members with the author's name; position 1 is the newest per lot."""
    authors = members.select(F.col("id").alias("__author"), F.col("name").alias("author_name"))
    c = comments.join(authors, comments.who_comments == authors["__author"], "inner")
    keys = c.select("item_id", "id", "created_at")
    order = [F.col("created_at").desc(), F.col("id").desc()]
    ranked = number_within(keys, ["item_id"], order).select(F.col("id").alias("__cid"), "position")
    return (c.join(ranked, c.id == ranked["__cid"], "inner")
            .select("item_id", "id", "created_at", "author_name", "comment", F.col("position").cast("int")))


def lot_bid_history(bids: DataFrame, members: DataFrame) -> DataFrame:
    """Every distinct bid, newest first per lot (NULL times last, ties to the larger id),
    with the bidder's name when the bidder is a member."""
    b = distinct_bids(bids)
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    ranked = number_within(b, ["item_id"], order)
    names = members.select(F.col("id").alias("__m"), F.col("name").alias("bidder_name"))
    return (ranked.join(names, ranked.who_try_to_buy == names["__m"], "left")
            .select("item_id", "id", "bid", "created_at", F.col("who_try_to_buy").alias("bidder_id"),
                    "bidder_name", F.col("position").cast("int")))


def latest_auction_lots(lots: DataFrame, auctions: DataFrame) -> DataFrame:
    """Lots of the auction with the latest date (ties to the smaller auction id)."""
    latest = (auctions.orderBy(F.col("day_of_auction").desc(), F.col("id").asc()).limit(1)
              .select(F.col("id").alias("__auction")))
    return (lots.join(F.broadcast(latest), lots.auction_id == latest["__auction"], "left_semi")
            .select("id", "title", "catalog_id", "is_active"))


def lot_photo_list(lots: DataFrame) -> DataFrame:
    """One row per photo file name of each lot."""
    return (lots.select(F.col("id").alias("item_id"), F.explode("photo_files").alias("filename"))
            .where(F.col("filename").isNotNull()))


def lot_photos(lots: DataFrame, item_id: int) -> DataFrame:
    """Photo file names of one lot (the parameterised lookup)."""
    return lot_photo_list(lots.where(F.col("id") == F.lit(item_id)))


def lot_counts(lots: DataFrame, auctions: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Lots per catalog name and per auction name in one result.

    Lots are counted per reference id first (partial aggregation), and only those small
    counts meet the dimension tables.
    """
    def by(ref: str, dim: DataFrame, grouping: str) -> DataFrame:
        counts = lots.groupBy(ref).agg(F.count(F.lit(1)).alias("__n"))
        d = dim.select(F.col("id").alias("__dim"), "name")
        return (counts.join(d, counts[ref] == d["__dim"], "inner").groupBy("name")
                .agg(F.sum("__n").alias("lots"))
                .select(F.lit(grouping).alias("grouping"), "name", "lots"))

    return by("catalog_id", catalogs, "catalog").unionByName(by("auction_id", auctions, "auction"))


def trading_parties(lots: DataFrame) -> DataFrame:
    """Distinct buyers (winners) and sellers of sold lots, without member 1 and NULL."""
    sold = lots.where(F.col("is_active") == F.lit(SOLD))

    def side(col: str, name: str) -> DataFrame:
        return (sold.select(F.col(col).alias("member_id"))
                .where(F.col("member_id").isNotNull() & (F.col("member_id") != PLACEHOLDER_MEMBER))
                .distinct().select(F.lit(name).alias("side"), "member_id"))

    return side("winner_id", "buyer").unionByName(side("seller_id", "seller"))


def lot_activity_summary(lots: DataFrame, bids: DataFrame, comments: DataFrame) -> DataFrame:
    """Per lot: distinct bids, distinct bidders, highest bid and number of comments."""
    b = (distinct_bids(bids).groupBy("item_id")
         .agg(F.count(F.lit(1)).alias("bids"), F.count_distinct("who_try_to_buy").alias("bidders"),
              F.max("bid").alias("max_bid")))
    c = comments.groupBy(F.col("item_id").alias("__citem")).agg(F.count(F.lit(1)).alias("comments"))
    return (lots.select("id")
            .join(b, lots.id == b.item_id, "left")
            .join(c, lots.id == c["__citem"], "left")
            .select("id", F.coalesce("bids", F.lit(0)).alias("bids"),
                    F.coalesce("bidders", F.lit(0)).alias("bidders"), "max_bid",
                    F.coalesce("comments", F.lit(0)).alias("comments")))


def _statement(lots: DataFrame, members: DataFrame, auctions: DataFrame, catalogs: DataFrame,
               commissions: DataFrame, party_col: str, party_name: str, commission_col: str,
               rate_name: str) -> DataFrame:
    sold = lots.where(F.col("is_active") == F.lit(SOLD))
    m = members.select(F.col("id").alias("__m"), "name", "phone", "e_mail", F.col(commission_col).alias("__cid"))
    a = auctions.select(F.col("id").alias("__a"), F.col("name").alias("auction_name"))
    c = catalogs.select(F.col("id").alias("__c"), F.col("name").alias("catalog_name"))
    r = commissions.select(F.col("id").alias("__r"), F.col("rate").alias(rate_name))
    return (sold.join(m, sold[party_col] == m["__m"], "inner")
            .join(a, sold.auction_id == a["__a"], "left")
            .join(F.broadcast(c), sold.catalog_id == c["__c"], "left")
            .join(F.broadcast(r), F.col("__cid") == r["__r"], "left")
            .select("id", F.col(party_col).alias(party_name), "name", "phone", "e_mail", "auction_name",
                    "catalog_name", "hammer_price", rate_name))


def buyer_statement(lots, members, auctions, catalogs, commissions) -> DataFrame:
    """Each sold lot with its buyer's contact details and the buyer's commission rate."""
    return _statement(lots, members, auctions, catalogs, commissions,
                      "winner_id", "buyer_id", "buy_commission_id", "buy_rate")


def seller_statement(lots, members, auctions, catalogs, commissions) -> DataFrame:
    """Each sold lot with its seller's contact details and the seller's own sell rate."""
    return _statement(lots, members, auctions, catalogs, commissions,
                      "seller_id", "seller_id", "sell_commission_id", "sell_rate")


def _json_lines(lots_col: str = "id") -> F.Column:
    line = F.struct(F.col(lots_col).alias("item_id"), F.col("title"), F.col("hammer_price").alias("price"))
    return F.to_json(F.sort_array(F.collect_list(line)), {"ignoreNullFields": "false"})


def invoice_lines_json(lots: DataFrame) -> DataFrame:
    """One JSON array per buyer (> 1) of sold lots: ``{item_id, title, price}`` by lot id."""
    sold = lots.where((F.col("is_active") == F.lit(SOLD)) & (F.col("winner_id") > PLACEHOLDER_MEMBER))
    return (sold.groupBy(F.col("winner_id").alias("buyer_id"))
            .agg(F.count(F.lit(1)).alias("line_count"), _json_lines().alias("lines_json")))


def party_invoices(lots: DataFrame, members: DataFrame, commissions: DataFrame,
                   party_col: str, commission_col: str, sign: int, party_name: str) -> DataFrame:
    """Invoices per trading party of sold lots.

    ``to_pay = total * (100 + sign * rate) / 100`` in exact decimals, rounded half up to cents
    and then half up to a whole number. Lots are aggregated per party before any join, so
    only one row per party meets ``members`` and ``commissions``.
    """
    sold = lots.where((F.col("is_active") == F.lit(SOLD)) & (F.col(party_col) > PLACEHOLDER_MEMBER))
    per_party = (sold.groupBy(F.col(party_col).alias("__party"))
                 .agg(F.sum(F.coalesce(F.col("hammer_price"), F.lit(0).cast("decimal(11,2)"))).alias("__total"),
                      _json_lines().alias("lines_json")))
    m = members.select(F.col("id").alias("__m"), F.col(commission_col).alias("__cid"))
    r = commissions.select(F.col("id").alias("__r"), F.col("rate").alias("__rate"))
    factor = (F.lit(100) + F.lit(sign) * F.col("__rate")).cast("decimal(6,0)")
    exact = F.col("__total") * factor / F.lit(100).cast("decimal(3,0)")
    to_pay = F.round(F.round(exact, 2), 0).cast("long")
    return (per_party.join(m, per_party["__party"] == m["__m"], "inner")
            .join(F.broadcast(r), F.col("__cid") == r["__r"], "left")
            .select(F.col("__party").alias(party_name), to_pay.alias("to_pay"), "lines_json",
                    F.lit("NOT").alias("is_paid")))


def buyer_invoices(lots: DataFrame, members: DataFrame, commissions: DataFrame) -> DataFrame:
    """Per buyer: hammer total plus the buyer's commission, rounded twice, with JSON lines."""
    return party_invoices(lots, members, commissions, "winner_id", "buy_commission_id", +1, "buyer_id")


def seller_invoices(lots: DataFrame, members: DataFrame, commissions: DataFrame) -> DataFrame:
    """Per seller: hammer total less the seller's commission, rounded twice, with JSON lines."""
    return party_invoices(lots, members, commissions, "seller_id", "sell_commission_id", -1, "seller_id")
