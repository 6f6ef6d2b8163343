"""Explicit schemas of the raw source tables.

Raw exports are always read with these schemas so that a drifting file never
changes a column's type silently. Ids are 64-bit, timestamps carry no time
zone, and money is decimal(18,2).
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _s(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ITEM = T.StructType([T.StructField("menu_id", T.LongType(), True), T.StructField("quantity", T.IntegerType(), True)])
ITEMS = T.ArrayType(ITEM, True)
CHANGE = T.StructType([T.StructField("field", T.StringType(), True), T.StructField("value", T.StringType(), True)])

RAW = {
    "app_users": _s(("id", T.LongType()), ("email", T.StringType()), ("name", T.StringType()),
                    ("role", T.StringType()), ("active", T.BooleanType()), ("created_at", TS), ("updated_at", TS)),
    "restaurants": _s(("id", T.LongType()), ("name", T.StringType()), ("description", T.StringType()),
                      ("address", T.StringType()), ("phone", T.StringType()), ("email", T.StringType()),
                      ("admin_id", T.LongType()), ("opens_at", T.StringType()), ("closes_at", T.StringType()),
                      ("total_tables", T.IntegerType()), ("rating", T.DoubleType()), ("created_at", TS),
                      ("updated_at", TS)),
    "dishes": _s(("id", T.LongType()), ("restaurant_id", T.LongType()), ("name", T.StringType()),
                 ("description", T.StringType()), ("price", MONEY), ("available", T.BooleanType()),
                 ("prep_minutes", T.IntegerType()), ("category", T.StringType()), ("created_at", TS),
                 ("updated_at", TS)),
    "bookings": _s(("id", T.LongType()), ("user_id", T.LongType()), ("restaurant_id", T.LongType()),
                   ("date", T.DateType()), ("time", T.StringType()), ("party_size", T.IntegerType()),
                   ("status", T.StringType()), ("notes", T.StringType()), ("table_number", T.IntegerType()),
                   ("created_at", TS), ("updated_at", TS)),
    "food_orders": _s(("id", T.LongType()), ("user_id", T.LongType()), ("restaurant_id", T.LongType()),
                      ("items", T.StringType()), ("subtotal", MONEY), ("tax", MONEY), ("total", MONEY),
                      ("status", T.StringType()), ("delivery_type", T.StringType()),
                      ("delivery_address", T.StringType()), ("notes", T.StringType()),
                      ("delivery_zone", T.StringType()), ("created_at", TS), ("updated_at", TS)),
    "referrals": _s(("referrer_id", T.LongType()), ("referred_id", T.LongType()), ("created_at", TS)),
    "zones": _s(("name", T.StringType()), ("priority", T.IntegerType())),
    "zone_links": _s(("zone_a", T.StringType()), ("zone_b", T.StringType()), ("km", T.IntegerType())),
    "search_requests": _s(("query_id", T.LongType()), ("query_text", T.StringType()), ("requested_at", TS)),
    "booking_requests": _s(("request_id", T.LongType()), ("user_id", T.LongType()), ("restaurant_id", T.LongType()),
                           ("date", T.DateType()), ("time", T.StringType()), ("party_size", T.IntegerType()),
                           ("requested_at", TS)),
    "order_requests": _s(("request_id", T.LongType()), ("user_id", T.LongType()), ("restaurant_id", T.LongType()),
                         ("items", ITEMS), ("delivery_type", T.StringType()), ("delivery_address", T.StringType()),
                         ("requested_at", TS)),
    "change_requests": _s(("request_id", T.LongType()), ("entity", T.StringType()), ("target_id", T.LongType()),
                          ("action", T.StringType()), ("requested_by", T.LongType()),
                          ("changes", T.ArrayType(CHANGE, True)), ("requested_at", TS)),
    "document_exports": _s(("doc_key", T.LongType()), ("collection", T.StringType()), ("body", T.StringType()),
                           ("exported_at", TS)),
}
RAW["backoffice_requests"] = RAW["change_requests"]

# Value sets of the application's enums, in their canonical lower-case spelling.
ROLES = ("customer", "admin")
ORDER_STATUSES = ("pending", "confirmed", "preparing", "ready", "delivered", "cancelled")
DELIVERY_TYPES = ("delivery", "pickup", "dine_in")
BOOKING_STATUSES = ("reserved", "cancelled")
OPEN_ORDER_STATUSES = ("pending", "confirmed", "preparing", "ready")
