"""Table maintenance re-expressed as batch jobs: a snapshot plus requests in, a new snapshot
plus one status per request out.

Row-at-a-time procedures (register a user, add a lot, patch a profile, rekey a parent)
become joins and aggregates over the whole request set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import save_table

LOT_STATES = ("active", "sold", "unsold", "cancel")
OPENING_STATE = {"is_active": "active", "winner_id": 1, "hammer_price": 0}


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == F.lit(""))


def email_key(c: str = "e_mail") -> F.Column:
    """E-mail identity: surrounding blanks and letter case do not matter."""
    return F.lower(F.trim(F.col(c)))


def register_members(requests: DataFrame) -> DataFrame:
    """Judge registration requests (one per row, in ascending id order).

    First match wins: ``missing field`` (e-mail, password, name, birthday or address NULL or
    blank), ``invalid address`` (not a JSON object), ``duplicate e-mail`` (an earlier accepted
    request holds the same e-mail key), else ``ok``. The earliest valid request per e-mail
    key is found with a ``min`` aggregate (partial on the map side), not a window, so a key
    repeated by many requests does not land in one task.
    Returns the requests with ``e_mail_key`` and ``status``; accepted rows have NULL
    commission ids replaced by the default 1.
    """
    missing = _blank("e_mail") | _blank("passwd") | _blank("name") | F.col("birthday").isNull() | _blank("address")
    parsed = F.try_parse_json(F.col("address"))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    r = (requests.withColumn("e_mail_key", email_key())
         .withColumn("__pre", F.when(missing, F.lit("missing field"))
                     .when(~is_object, F.lit("invalid address"))))
    first = (r.where(F.col("__pre").isNull()).groupBy(F.col("e_mail_key").alias("__key"))
             .agg(F.min("id").alias("__first")))
    j = r.join(first, r.e_mail_key == first["__key"], "left")
    status = (F.when(F.col("__pre").isNotNull(), F.col("__pre"))
              .when(F.col("id") != F.col("__first"), F.lit("duplicate e-mail"))
              .otherwise(F.lit("ok")))
    ok = status == F.lit("ok")
    out = j.withColumn("status", status)
    for c in ("buy_commission_id", "sell_commission_id"):
        if c in requests.columns:
            out = out.withColumn(c, F.when(ok, F.coalesce(F.col(c), F.lit(1).cast("long"))).otherwise(F.col(c)))
    return out.drop("__pre", "__key", "__first")


def judge_lots(requests: DataFrame, members: DataFrame, auctions: DataFrame, catalogs: DataFrame) -> DataFrame:
    """The requests with their ``status``: every reference must resolve and the grades be in range.

    Accepted listings open as ``active`` with winner 1 and price 0.00; the others keep their values.
    """
    m = members.select(F.col("id").alias("__m"))
    a = auctions.select(F.col("id").alias("__a"))
    c = catalogs.select(F.col("id").alias("__c"))
    j = (requests.join(m, requests.seller_id == m["__m"], "left")
         .join(a, requests.auction_id == a["__a"], "left")
         .join(F.broadcast(c), requests.catalog_id == c["__c"], "left"))
    status = (F.when(F.col("__m").isNull(), F.lit("unknown seller"))
              .when(F.col("__a").isNull(), F.lit("unknown auction"))
              .when(F.col("__c").isNull(), F.lit("unknown catalog"))
              .when(~F.coalesce(F.col("item_condition").between(1, 5), F.lit(False)), F.lit("invalid condition"))
              .when(~F.coalesce(F.col("restriction_id").between(1, 3), F.lit(False)), F.lit("invalid restriction"))
              .otherwise(F.lit("ok")))
    opened = {c: F.when(F.col("status") == "ok", F.lit(v).cast(requests.schema[c].dataType)).otherwise(F.col(c))
              for c, v in OPENING_STATE.items()}
    return j.withColumn("status", status).withColumns(opened).select(*requests.columns, "status")


def patch_rows(current: DataFrame, changes: DataFrame, key: str, fields: Sequence[str],
               change_time: str = "changed_at", updated_col: str = "updated_at") -> DataFrame:
    """Apply partial changes in time order: a non-NULL field overwrites, NULL keeps the value.

    ``updated_col`` moves to the time of the last change that actually altered a value and
    is otherwise kept. A change alters field ``f`` when its value differs from the value in
    force just before it (the latest earlier non-NULL change, or the current value).
    """
    base = current.select(F.col(key).alias("__k"), *[F.col(f).alias(f"__old_{f}") for f in fields])
    ch = changes.join(base, changes[key] == base["__k"], "inner")
    before = Window.partitionBy(key).orderBy(change_time).rowsBetween(Window.unboundedPreceding, -1)
    altered = F.lit(False)
    for f in fields:
        prev = F.coalesce(F.last(F.col(f), ignorenulls=True).over(before), F.col(f"__old_{f}"))
        ch = ch.withColumn(f"__prev_{f}", prev)
        altered = altered | (F.col(f).isNotNull() & ~F.col(f).eqNullSafe(F.col(f"__prev_{f}")))
    ch = ch.withColumn("__altered", altered)
    latest = ch.groupBy(F.col(key).alias("__ck")).agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(change_time))).alias(f"__new_{f}") for f in fields],
        F.max(F.when(F.col("__altered"), F.col(change_time))).alias("__moved"))
    j = current.join(latest, current[key] == latest["__ck"], "left")
    out = j.withColumns({f: F.coalesce(F.col(f"__new_{f}"), F.col(f)) for f in fields})
    out = out.withColumn(updated_col, F.coalesce(F.col("__moved"), F.col(updated_col)))
    return out.select(*current.columns)


def apply_key_changes(parents: DataFrame, children: DataFrame, fk: str, rekeys: DataFrame,
                      deletes: DataFrame, parent_key: str = "id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cascade renumbered parent keys to children and refuse deleting referenced parents.

    ``rekeys`` has ``(old_id, new_id)``, ``deletes`` has ``old_id``. Returns
    ``(new parents, new children, refused deletions)``; children whose reference is unknown
    keep it unchanged.
    """
    referenced = deletes.join(children.select(F.col(fk).alias("__ref")),
                              deletes.old_id == F.col("__ref"), "left_semi")
    allowed = deletes.join(referenced.select(F.col("old_id").alias("__r")), deletes.old_id == F.col("__r"), "left_anti")
    kept = parents.join(allowed, parents[parent_key] == allowed.old_id, "left_anti")
    rk = rekeys.select(F.col("old_id").alias("__old"), F.col("new_id").alias("__new"))
    new_parents = (kept.join(rk, kept[parent_key] == F.col("__old"), "left")
                   .withColumn(parent_key, F.coalesce(F.col("__new"), F.col(parent_key))).drop("__old", "__new"))
    new_children = (children.join(rk, children[fk] == F.col("__old"), "left")
                    .withColumn(fk, F.coalesce(F.col("__new"), F.col(fk))).drop("__old", "__new"))
    return new_parents, new_children, referenced.select("old_id").withColumn("reason", F.lit("referenced"))


def audit_auction(t) -> DataFrame:
    """One row per (table, check) with the number of offending rows (0 included)."""
    tables = {n: getattr(t, n) for n in ("members", "commissions", "auctions", "catalogs", "lots", "bids", "lot_comments")}
    checks: list[DataFrame] = []

    def row(table: str, check: str, violations: DataFrame) -> DataFrame:
        return violations.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                                 F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))

    def repeated(df: DataFrame, expr: F.Column, null_counts: bool) -> DataFrame:
        g = df.groupBy(expr.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
        bad = (F.col("__n") > 1) | (F.col("__v").isNull() if null_counts else F.lit(False))
        return g.agg(F.sum(F.when(bad, F.col("__n")).otherwise(0)).alias("v"))

    for name, df in tables.items():
        checks.append(row(name, "pk", repeated(df, F.col("id"), True)))
    m = tables["members"]
    checks.append(row("members", "unique_e_mail", repeated(m.where(F.col("e_mail").isNotNull()), email_key(), False)))
    for name in ("auctions", "catalogs"):
        checks.append(row(name, "unique_name", repeated(tables[name].where(F.col("name").isNotNull()), F.col("name"), False)))
    lots = tables["lots"]
    checks.append(row("lots", "status_domain", lots.agg(
        F.count_if(F.col("is_active").isNull() | ~F.col("is_active").isin(*LOT_STATES)).alias("v"))))
    refs = [("lots", "seller_id", "members"), ("lots", "winner_id", "members"), ("lots", "auction_id", "auctions"),
            ("lots", "catalog_id", "catalogs"), ("bids", "item_id", "lots"), ("bids", "who_try_to_buy", "members"),
            ("lot_comments", "item_id", "lots"), ("lot_comments", "who_comments", "members"),
            ("members", "buy_commission_id", "commissions"), ("members", "sell_commission_id", "commissions")]
    for child, col, parent in refs:
        parent_ids = tables[parent].select(F.col("id").alias("__pid")).where(F.col("__pid").isNotNull()).distinct()
        orphans = tables[child].where(F.col(col).isNotNull()).join(
            parent_ids, F.col(col) == F.col("__pid"), "left_anti")
        checks.append(row(child, f"fk_{col}", orphans.agg(F.count(F.lit(1)).alias("v"))))
    checks.append(row("bids", "positive_bid", tables["bids"].agg(F.count_if(F.col("bid") <= 0).alias("v"))))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def typed_columns(raw: DataFrame, schema: Sequence[tuple[str, str]],
                  defaults: dict[str, object] | None = None) -> DataFrame:
    """Coerce text columns to declared types; empty or unparsable text becomes NULL, then
    column defaults fill NULLs. Adds ``__bad_fields``: how many non-empty texts failed."""
    defaults = defaults or {}
    out, bad = [], F.lit(0)
    for name, dtype in schema:
        text = F.col(name)
        if dtype == "string":
            val = text
        else:
            val = text.try_cast(dtype)
            bad = bad + F.when(text.isNotNull() & (text != "") & val.isNull(), 1).otherwise(0)
        if name in defaults:
            val = F.coalesce(val, F.lit(defaults[name]).cast(dtype))
        out.append(val.alias(name))
    return raw.select(*out, bad.alias("__bad_fields"))


def load_text(raw: DataFrame, schema: Sequence[tuple[str, str]], defaults: dict[str, object], out: str) -> tuple[DataFrame, DataFrame]:
    """Write ``raw`` text as a typed table ``rows`` below ``out``, and to ``report`` how many rows there
    are and how many held text that does not parse. Returns both tables."""
    typed = save_table(typed_columns(raw, schema, defaults), f"{out}/typed")
    report = typed.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("__bad_fields") > 0).alias("n_unparsable"))
    return save_table(typed.drop("__bad_fields"), f"{out}/rows"), save_table(report, f"{out}/report")
