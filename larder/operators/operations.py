"""The application's business rules, applied to whole batches of requests.

Each function takes snapshots (and, where needed, a request table with an
arrival order) and returns new DataFrames; rejected requests carry a
``reason``. Rules that look sequential are computed in closed form:

* table assignment: the k-th accepted request of a restaurant and day takes
  the k-th lowest free table while active + k <= tables;
* sign-ups: the first account per email in arrival order wins;
* booking cancellations: only the owner's first request can apply, and only
  if the booking is still reserved;
* email patches: a patch is refused when another user holds the email at that
  moment; acceptance depends only on earlier patches, so a few rounds of
  re-deciding every patch from the previous round's decisions reach the
  sequential answer (each round fixes at least one more link of any chain).

Per-group numbering uses the skew-safe ``sequence_number`` so one restaurant
with a third of all requests is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import round_money
from larder.functions.ranking import sequence_number, top_k
from larder.functions.timeparts import at_time, seconds_of_day
from larder.session import cut_lineage
from larder.sources.canonical import DISH_COLUMNS, USER_COLUMNS

TAX_RATE = "0.08"


def _key(df_requested_at: str = "requested_at", df_request_id: str = "request_id") -> Column:
    return F.struct(F.col(df_requested_at).alias("at"), F.col(df_request_id).alias("id"))


def _change(field: str) -> Column:
    """The last change entry for ``field`` (null when the request does not list it)."""
    return F.try_element_at(F.filter("changes", lambda c: c["field"] == field), F.lit(-1))


# Lookups and listings ----------------------------------------------------------------------------------------------

def lookup_rows(table: DataFrame, keys: DataFrame, table_key: str = "id", key: str = "key") -> DataFrame:
    """Rows of ``table`` whose key appears among ``keys``, each row once."""
    return table.join(keys.select(F.col(key).alias(table_key)), table_key, "left_semi")


def paginate(rows: DataFrame, group: str, order: list, row_id: str, skip: int = 0, limit: int = 10) -> DataFrame:
    """Rows skip+1 .. skip+limit of each group's listing in a stable order."""
    if not 1 <= limit <= 100 or skip < 0:
        raise ValueError("limit must be between 1 and 100 and skip non-negative")
    ranked = top_k(rows, [group], order, skip + limit, "_pos").filter(F.col("_pos") > skip)
    return ranked.select(group, (F.col("_pos") - skip).cast("int").alias("page_row"), row_id)


# Bookings ----------------------------------------------------------------------------------------------------------

def day_occupancy(bookings: DataFrame) -> DataFrame:
    """Per restaurant and day with bookings: active reservations and their distinct table numbers."""
    active = F.col("status") == "reserved"
    return bookings.groupBy("restaurant_id", "date").agg(
        F.count(F.when(active, 1)).alias("active"),
        F.array_sort(F.collect_set(F.when(active, F.col("table_number")))).alias("occupied_tables"))


def table_availability(bookings: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Active reservations, occupied tables and whether a table is free, per restaurant and day."""
    tables = restaurants.select(F.col("id").alias("restaurant_id"), "total_tables")
    occ = day_occupancy(bookings.join(tables, "restaurant_id", "left_semi")).join(tables, "restaurant_id")
    return occ.select("restaurant_id", "date", "active", "occupied_tables",
                      (F.col("active") < F.col("total_tables")).alias("has_room"))


def assign_tables(requests: DataFrame, bookings: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each request, in arrival order, gets the lowest free table of its restaurant and day, or a reason."""
    tables = restaurants.select(F.col("id").alias("restaurant_id"), F.col("total_tables").alias("_t"))
    known = requests.join(tables, "restaurant_id", "left_semi")
    unknown = requests.join(tables, "restaurant_id", "left_anti").select(
        "request_id", F.lit(None).cast("int").alias("table_number"), F.lit("unknown_restaurant").alias("reason"))
    numbered = sequence_number(known.select("request_id", "restaurant_id", "date", "requested_at"),
                               ["restaurant_id", "date"], ["requested_at", "request_id"], "_k")
    occ = day_occupancy(bookings)
    withc = (numbered.join(tables, "restaurant_id").join(occ, ["restaurant_id", "date"], "left")
             .withColumn("_c", F.coalesce("active", F.lit(0)))
             .withColumn("_o", F.coalesce("occupied_tables", F.array().cast("array<int>"))))
    free = F.when(F.col("_t") >= 1, F.array_except(F.sequence(F.lit(1), F.col("_t")), F.col("_o"))).otherwise(
        F.array().cast("array<int>"))
    ok = (F.col("_c") + F.col("_k")) <= F.col("_t")
    assigned = withc.select(
        "request_id", F.when(ok, F.try_element_at(free, F.col("_k").cast("int"))).cast("int").alias("table_number"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("full")).alias("reason"))
    return assigned.unionByName(unknown)


# Orders ------------------------------------------------------------------------------------------------------------

def admit_orders(requests: DataFrame, dishes: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Accept or reject order requests; accepted ones are priced from their first item, without tax."""
    first = F.try_element_at("items", F.lit(1))
    d = dishes.select(F.col("id").alias("_dish"), F.col("restaurant_id").alias("_dish_rest"), "price", "available")
    r = restaurants.select(F.col("id").alias("restaurant_id"), F.lit(True).alias("_rest_known"))
    df = (requests.withColumn("_dish", first["menu_id"]).withColumn("_qty", first["quantity"])
          .join(r, "restaurant_id", "left").join(d, "_dish", "left"))
    dtype = F.coalesce(F.lower(F.trim("delivery_type")), F.lit("pickup"))
    address = F.col("delivery_address")
    reason = (F.when(F.coalesce(F.size("items"), F.lit(0)) <= 0, F.lit("no_items"))
              .when(F.exists("items", lambda x: F.coalesce(x["quantity"], F.lit(0)) <= 0), F.lit("bad_quantity"))
              .when(F.col("_rest_known").isNull(), F.lit("unknown_restaurant"))
              .when(F.col("_dish_rest").isNull() & F.col("price").isNull(), F.lit("unknown_dish"))
              .when(F.col("_dish_rest") != F.col("restaurant_id"), F.lit("wrong_restaurant"))
              .when(~F.col("available"), F.lit("unavailable_dish"))
              .when((dtype == "delivery") & (address.isNull() | (F.trim(address) == "")), F.lit("missing_address")))
    priced = round_money(F.col("price") * F.col("_qty"))
    return df.withColumn("reason", reason).select(
        "request_id", "reason", F.when(F.col("reason").isNull(), priced).alias("subtotal"),
        F.when(F.col("reason").isNull(), F.lit(0.0)).alias("tax"),
        F.when(F.col("reason").isNull(), priced).alias("total"),
        F.when(F.col("reason").isNull(), F.lit("pending")).alias("status"))


def price_baskets(requests: DataFrame, dishes: DataFrame, tax_rate: str = TAX_RATE) -> DataFrame:
    """Price every item at current dish prices plus tax, for requests whose items are all known dishes."""
    lines = requests.select("request_id", F.explode_outer("items").alias("it"))
    prices = dishes.select(F.col("id").alias("_menu"), "price")
    priced = lines.join(prices, F.col("it.menu_id") == F.col("_menu"), "left")
    agg = priced.groupBy("request_id").agg(
        F.count("it").alias("_n"), F.count("price").alias("_known"),
        F.sum(F.col("price") * F.col("it.quantity")).alias("_sum"))
    ok = agg.filter(F.col("_n") == F.col("_known"))
    sub = F.round(F.coalesce(F.col("_sum"), F.lit(0)), 2).cast("decimal(18,2)")
    tax = F.round(sub * F.lit(tax_rate).cast("decimal(4,2)"), 2).cast("decimal(18,2)")
    return requests.select("request_id", "items").join(ok, "request_id").select(
        "request_id", "items", sub.cast("double").alias("subtotal"), tax.cast("double").alias("tax"),
        (sub + tax).cast("double").alias("total"))


def assign_ids(accepted: DataFrame, orders: DataFrame) -> DataFrame:
    """Consecutive order ids after the largest existing id, in (requested_at, request_id) order."""
    top = orders.agg(F.max("id").alias("m")).first()["m"] or 0
    numbered = sequence_number(accepted.select("request_id", "requested_at"), [], ["requested_at", "request_id"], "_n")
    return numbered.select("request_id", (F.lit(top) + F.col("_n")).cast("long").alias("order_id"))


# Users -------------------------------------------------------------------------------------------------------------

def insert_unique_users(signups: DataFrame) -> DataFrame:
    """Replay sign-ups in (created_at, id) order: the first account per exact email wins."""
    firsts = signups.groupBy("email").agg(F.min(F.struct("created_at", "id")).alias("_f")).select(
        F.col("_f.id").alias("id"), F.lit(True).alias("_first"))
    return signups.select("id").join(firsts, "id", "left").select(
        "id", F.coalesce("_first", F.lit(False)).alias("accepted"),
        F.when(F.col("_first").isNull(), F.lit("email_taken")).alias("reason"))


def _email_conflicts(patches: DataFrame, users: DataFrame, accepted: DataFrame) -> DataFrame:
    """Email patches refused because another user holds the email when they apply."""
    events = (users.select(F.col("id").alias("user"), F.lit(None).cast("struct<at:timestamp_ntz,id:bigint>").alias("k"),
                           F.col("email"))
              .unionByName(accepted))
    nxt = F.lead("k").over(Window.partitionBy("user").orderBy(F.asc_nulls_first("k")))
    held = events.withColumn("until", nxt).filter(F.col("email").isNotNull())
    p = patches.filter(F.col("email").isNotNull()).alias("p")
    h = held.alias("h")
    cond = ((F.col("p.email") == F.col("h.email")) & (F.col("p.user") != F.col("h.user"))
            & (F.col("h.k").isNull() | (F.col("h.k") < F.col("p.k")))
            & (F.col("h.until").isNull() | (F.col("h.until") > F.col("p.k"))))
    return p.join(h, cond, "left_semi").select("request_id")


def judge_user_patches(users: DataFrame, requests: DataFrame, left: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """User patches to apply, and rejected ones with their reason.

    ``left (user, k)`` names users who are deleted at some moment, which frees their email.
    """
    patches = requests.filter((F.col("entity") == "user") & (F.col("action") == "patch")).select(
        "request_id", F.col("target_id").alias("user"), _key().alias("k"), "requested_at", "changes")
    ids = users.select(F.col("id").alias("user"))
    unknown = patches.join(ids, "user", "left_anti").select("request_id", F.lit("unknown_target").alias("reason"))
    known = patches.join(ids, "user", "left_semi")
    email_patches = cut_lineage(known.filter(_change("email").isNotNull()).select(
        "request_id", "user", "k", _change("email")["value"].alias("email")))
    refused = email_patches.limit(0).select("request_id")
    while True:
        accepted = email_patches.join(refused, "request_id", "left_anti").select("user", "k", "email")
        if left is not None:
            accepted = accepted.unionByName(left.select("user", "k", F.lit(None).cast("string").alias("email")))
        new_refused = cut_lineage(_email_conflicts(email_patches, users, accepted))
        same = (new_refused.join(refused, "request_id", "left_anti").isEmpty()
                and refused.join(new_refused, "request_id", "left_anti").isEmpty())
        refused = new_refused
        if same:
            break
    taken = refused.select("request_id", F.lit("email_taken").alias("reason"))
    applied = known.join(refused, "request_id", "left_anti").withColumnRenamed("user", "target_id")
    return applied, unknown.unionByName(taken)


def patch_users(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply user patches in order; returns (new user table, rejected requests with reason)."""
    applied, rejected = judge_user_patches(users, requests)
    snapshot = apply_field_changes(users, applied, {"email": "string", "name": "string", "role": "string", "active": "boolean"})
    return snapshot.select(*USER_COLUMNS), rejected


def apply_field_changes(table: DataFrame, applied: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Set each listed field to the value of the latest applied request naming it; bump updated_at.

    ``applied`` has ``target_id``, ``requested_at``, ``request_id`` (or a key ``k``) and ``changes``;
    an explicit null value sets the field to null; an unlisted field, or one whose value
    does not fit its type, is left alone. Of a field listed twice the last entry counts.
    """
    if "k" not in applied.columns:
        applied = applied.withColumn("k", _key())
    entries = applied.select("target_id", "k", F.posexplode("changes").alias("n", "c"))
    value = F.col("c.value")
    aggs = [F.max(F.when((F.col("c.field") == f) & (value.isNull() | value.try_cast(kind).isNotNull()),
                         F.struct("k", "n", value.alias("v")))).alias(f"_set_{f}") for f, kind in fields.items()]
    per_target = entries.groupBy("target_id").agg(F.max("k").alias("_last"), *aggs)
    joined = table.join(per_target.withColumnRenamed("target_id", "id"), "id", "left")
    out = []
    for c in table.columns:
        if c in fields:
            s = F.col(f"_set_{c}")
            out.append(F.when(s.isNotNull(), s["v"].try_cast(fields[c])).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("_last.at"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


# Snapshots: upserts, cancellations, deletes ------------------------------------------------------------------------

def upsert_dishes(dishes: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the latest upsert per dish id: insert new ids, overwrite existing ones, keep creation times.

    A value that doesn't fit its field's type becomes null.
    """
    ups = requests.filter((F.col("entity") == "dish") & (F.col("action") == "upsert"))
    latest = ups.groupBy("target_id").agg(F.max(F.struct(_key().alias("k"), "changes")).alias("_u")).select(
        F.col("target_id").alias("id"), F.col("_u.k.at").alias("at"), F.col("_u.changes").alias("changes"))
    created = dishes.select("id", F.col("created_at").alias("_old_created"))
    rows = latest.join(created, "id", "left").select(
        "id", _change("restaurant_id")["value"].try_cast("long").alias("restaurant_id"),
        _change("name")["value"].alias("name"), _change("description")["value"].alias("description"),
        _change("price")["value"].try_cast("decimal(18,2)").alias("price"),
        _change("available")["value"].try_cast("boolean").alias("available"),
        _change("prep_minutes")["value"].try_cast("int").alias("prep_minutes"),
        _change("category")["value"].alias("category"),
        F.coalesce("_old_created", "at").alias("created_at"), F.col("at").alias("updated_at"))
    untouched = dishes.join(latest.select("id"), "id", "left_anti")
    return untouched.select(*DISH_COLUMNS).unionByName(rows.select(*DISH_COLUMNS))


def judge_booking_cancels(cancels: DataFrame, bookings: DataFrame) -> DataFrame:
    """``(request_id, target_id, requested_at, reason)`` of booking cancellations; the reason is null for those that succeed."""
    b = bookings.select(F.col("id").alias("target_id"), F.col("user_id").alias("_owner"), F.col("status").alias("_status"))
    br = cancels.withColumn("k", _key()).join(b, "target_id", "left")
    owner = F.col("requested_by") == F.col("_owner")
    first_owner = (br.filter(owner).groupBy("target_id").agg(F.min("k").alias("_first")))
    br = br.join(first_owner, "target_id", "left")
    reason = (F.when(F.col("_owner").isNull(), F.lit("unknown_target"))
              .when(~owner, F.lit("not_owner"))
              .when((F.col("k") != F.col("_first")) | (F.col("_status") != "reserved"), F.lit("not_cancellable")))
    return br.select("request_id", "target_id", "requested_at", reason.alias("reason"))


def apply_cancellations(requests: DataFrame, bookings: DataFrame, orders: DataFrame, users: DataFrame):
    """Apply cancellations and deactivations; returns (results, bookings, orders, users)."""
    reqs = requests.filter(((F.col("action") == "cancel") & F.col("entity").isin("booking", "order"))
                           | ((F.col("action") == "deactivate") & (F.col("entity") == "user")))
    reqs = reqs.select("request_id", "entity", "target_id", "requested_by", "requested_at")
    b_res = judge_booking_cancels(reqs.filter(F.col("entity") == "booking"), bookings)
    o_ids = orders.select(F.col("id").alias("target_id"), F.lit(True).alias("_exists"))
    u_ids = users.select(F.col("id").alias("target_id"), F.lit(True).alias("_exists"))

    def simple(entity, ids):
        rows = reqs.filter(F.col("entity") == entity).join(ids, "target_id", "left")
        return rows.select("request_id", "target_id", "requested_at",
                           F.when(F.col("_exists").isNull(), F.lit("unknown_target")).alias("reason"))

    o_res = simple("order", o_ids)
    u_res = simple("user", u_ids)
    results = b_res.unionByName(o_res).unionByName(u_res).select(
        "request_id", F.col("reason").isNull().alias("applied"), "reason")

    def bump(table, res, column, value):
        last = res.filter(F.col("reason").isNull()).groupBy(F.col("target_id").alias("id")).agg(
            F.max("requested_at").alias("_at"))
        j = table.join(last, "id", "left")
        cols = [F.when(F.col("_at").isNotNull(), value).otherwise(F.col(c)).alias(c) if c == column
                else F.coalesce(F.col("_at"), F.col(c)).alias(c) if c == "updated_at" else F.col(c)
                for c in table.columns]
        return j.select(*cols)

    new_bookings = bump(bookings, b_res, "status", F.lit("cancelled"))
    new_orders = bump(orders, o_res, "status", F.lit("cancelled"))
    new_users = bump(users, u_res, "active", F.lit(False))
    return results, new_bookings, new_orders, new_users


def cascade_delete(requests: DataFrame, users: DataFrame, restaurants: DataFrame, dishes: DataFrame,
                   bookings: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows removed by hard deletes with the declared cascades: (table_name, id), each once."""
    dels = requests.filter(F.col("action") == "delete").select("entity", F.col("target_id").alias("id"))
    gone_users = users.select("id").join(dels.filter(F.col("entity") == "user"), "id", "left_semi")
    direct_rest = restaurants.select("id").join(dels.filter(F.col("entity") == "restaurant"), "id", "left_semi")
    owned_rest = restaurants.select("id", F.col("admin_id")).join(
        gone_users.select(F.col("id").alias("admin_id")), "admin_id", "left_semi").select("id")
    gone_rest = direct_rest.unionByName(owned_rest).distinct()
    rest_key = gone_rest.select(F.col("id").alias("restaurant_id"))
    user_key = gone_users.select(F.col("id").alias("user_id"))
    gone_dishes = (dishes.select("id").join(dels.filter(F.col("entity") == "dish"), "id", "left_semi")
                   .unionByName(dishes.select("id", "restaurant_id").join(rest_key, "restaurant_id", "left_semi")
                                .select("id")))

    def by_owner(table):
        return (table.select("id", "restaurant_id").join(rest_key, "restaurant_id", "left_semi").select("id")
                .unionByName(table.select("id", "user_id").join(user_key, "user_id", "left_semi").select("id")))

    parts = [("users", gone_users), ("restaurants", gone_rest), ("dishes", gone_dishes),
             ("bookings", by_owner(bookings)), ("orders", by_owner(orders))]
    out = None
    for name, ids in parts:
        df = ids.select(F.lit(name).alias("table_name"), F.col("id"))
        out = df if out is None else out.unionByName(df)
    return out.distinct()


def remove_rows(table: DataFrame, removed: DataFrame, table_name: str) -> DataFrame:
    """``table`` without the rows listed for it in a ``cascade_delete`` result."""
    return table.join(removed.filter(F.col("table_name") == table_name).select("id"), "id", "left_anti")


# Authorisation and discovery ---------------------------------------------------------------------------------------

def check_ownership(users: DataFrame, restaurants: DataFrame, dishes: DataFrame, booking_requests: DataFrame,
                    order_requests: DataFrame, change_requests: DataFrame) -> DataFrame:
    """Authorise bookings and orders (customers) and restaurant and dish changes (the owning admin)."""
    u = users.select(F.col("id").alias("_uid"), F.col("role").alias("_role"))
    r = restaurants.select(F.col("id").alias("_rid"), F.col("admin_id").alias("_admin"))

    def customer(req, source):
        j = req.join(u, F.col("user_id") == F.col("_uid"), "left").join(r, F.col("restaurant_id") == F.col("_rid"), "left")
        reason = (F.when(F.col("_uid").isNull(), F.lit("unknown_user"))
                  .when(F.col("_role") != "customer", F.lit("wrong_role"))
                  .when(F.col("_rid").isNull(), F.lit("unknown_restaurant")))
        return j.select(F.lit(source).alias("source"), "request_id", reason.alias("reason"))

    changes = change_requests.filter(F.col("entity").isin("restaurant", "dish"))
    d = dishes.select(F.col("id").alias("_did"), F.col("restaurant_id").alias("_drest"))
    c = changes.join(d, (F.col("entity") == "dish") & (F.col("target_id") == F.col("_did")), "left")
    target_rest = (F.when(F.col("entity") == "restaurant", F.col("target_id"))
                   .when(F.col("_did").isNotNull(), F.col("_drest"))
                   .otherwise(_change("restaurant_id")["value"].try_cast("long")))
    c = (c.withColumn("_target_rest", target_rest)
         .join(u, F.col("requested_by") == F.col("_uid"), "left")
         .join(r, F.col("_target_rest") == F.col("_rid"), "left"))
    reason = (F.when(F.col("_uid").isNull(), F.lit("unknown_user"))
              .when(F.col("_role") != "admin", F.lit("wrong_role"))
              .when(F.col("_rid").isNull(), F.lit("unknown_restaurant"))
              .when(~F.col("_admin").eqNullSafe(F.col("requested_by")), F.lit("not_owner")))
    change_rows = c.select(F.lit("change").alias("source"), "request_id", reason.alias("reason"))
    return customer(booking_requests, "booking").unionByName(customer(order_requests, "order")).unionByName(change_rows)


def find_restaurants(restaurants: DataFrame, dishes: DataFrame, category: str = "pizza", open_at: str = "20:00:00",
                     min_rating: float = 3.5) -> DataFrame:
    """Restaurants with an available dish of ``category``, open at ``open_at`` and rated at least ``min_rating``."""
    serving = dishes.filter(F.col("available") & (F.col("category") == category)).select(
        F.col("restaurant_id").alias("id"))
    t = F.lit(open_at)
    open_now = (F.col("opens_at") <= t) & (t <= F.col("closes_at"))
    return (restaurants.filter(open_now & (F.coalesce(F.col("rating"), F.lit(0.0)) >= min_rating))
            .join(serving, "id", "left_semi")
            .select(F.col("id").alias("restaurant_id"), "name", "rating"))


# Validation --------------------------------------------------------------------------------------------------------

def _len_between(col: str, lo: int | None, hi: int) -> Column:
    n = F.char_length(F.col(col))
    ok = n <= hi if lo is None else (n >= lo) & (n <= hi)
    return F.col(col).isNull() | ok


def _violations(df: DataFrame, entity: str, rules: list[tuple[str, Column]]) -> DataFrame:
    broken = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules]))
    return df.select(F.lit(entity).alias("entity"), "id", F.explode(broken).alias("rule"))


def _required_len(col: str, lo: int, hi: int) -> Column:
    n = F.char_length(F.col(col))
    return F.col(col).isNotNull() & (n >= lo) & (n <= hi)


def record_violations(users: DataFrame, restaurants: DataFrame, dishes: DataFrame, bookings: DataFrame,
                      orders: DataFrame) -> DataFrame:
    """One row per (entity, id, rule) broken by a canonical record."""
    u = _violations(users, "user", [("email", _len_between("email", None, 255)),
                                    ("name", _required_len("name", 1, 255))])
    r = _violations(restaurants, "restaurant", [
        ("name", _required_len("name", 1, 255)), ("description", _len_between("description", None, 1000)),
        ("address", _required_len("address", 1, 500)), ("phone", _required_len("phone", 8, 20)),
        ("email", _len_between("email", None, 255)), ("total_tables", F.col("total_tables") > 0),
        ("closes_at", seconds_of_day(F.col("closes_at")) > seconds_of_day(F.col("opens_at")))])
    d = _violations(dishes, "dish", [
        ("name", _required_len("name", 1, 255)), ("description", _len_between("description", None, 500)),
        ("price", F.col("price") > 0), ("prep_minutes", F.col("prep_minutes").isNull() | (F.col("prep_minutes") > 0)),
        ("category", _len_between("category", None, 100))])
    b = _violations(bookings, "booking", [
        ("party_size", F.col("party_size").between(1, 20)), ("notes", _len_between("notes", None, 500)),
        ("table_number", F.col("table_number").isNull() | (F.col("table_number") > 0)),
        ("date", at_time(F.col("date"), F.col("time")) > F.col("created_at"))])
    o = _violations(orders, "order", [
        ("items", F.size("items") > 0), ("quantity", F.forall("items", lambda x: x["quantity"] > 0)),
        ("delivery_address", _len_between("delivery_address", None, 500)), ("notes", _len_between("notes", None, 500))])
    return u.unionByName(r).unionByName(d).unionByName(b).unionByName(o)
