"""Declared schemas and data-quality contracts, as plain data.

Three layers are declared here:

* ``RAW_TABLES``: the column names and types of the nine raw exports.  Stamp
  columns are declared ``timestamp`` but arrive as text; parsing them is the
  cleaning job's work, so readers keep them as strings.
* ``CONTRACTS``: what each clean table must look like - its columns, in order,
  with types, and the value rules it must satisfy.  One broken rule rejects the
  whole table; rows are never quarantined one by one.
* ``STAR_TABLES``: the five warehouse tables, with declared keys, text widths
  and not-null columns used by the warehouse checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw exports: table name -> ordered (column, declared type).
RAW_TABLES: dict[str, tuple[tuple[str, str], ...]] = {
    "raw_orders": (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp"),
        ("order_approved_at", "timestamp"),
        ("order_delivered_carrier_date", "timestamp"),
        ("order_delivered_customer_date", "timestamp"),
        ("order_estimated_delivery_date", "timestamp"),
    ),
    "raw_customers": (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "bigint"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    "raw_geolocation": (
        ("geolocation_zip_code_prefix", "bigint"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ),
    "raw_order_items": (
        ("order_id", "string"),
        ("order_item_id", "bigint"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "timestamp"),
        ("price", "double"),
        ("freight_value", "double"),
    ),
    "raw_order_payments": (
        ("order_id", "string"),
        ("payment_sequential", "bigint"),
        ("payment_type", "string"),
        ("payment_installments", "bigint"),
        ("payment_value", "double"),
    ),
    "raw_order_reviews": (
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "bigint"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "timestamp"),
        ("review_answer_timestamp", "timestamp"),
    ),
    "raw_products": (
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_lenght", "double"),
        ("product_description_lenght", "double"),
        ("product_photos_qty", "bigint"),
        ("product_weight_g", "bigint"),
        ("product_length_cm", "bigint"),
        ("product_height_cm", "bigint"),
        ("product_width_cm", "bigint"),
    ),
    "raw_sellers": (
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "bigint"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    "raw_category_translation": (
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ),
}

# The two product length headers are exported misspelled; either spelling is
# accepted on read and the clean table uses the corrected one.
PRODUCT_HEADER_FIXES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

# Clean table name -> raw table it is cleaned from.
RAW_OF = {
    "customers": "raw_customers",
    "geolocation": "raw_geolocation",
    "order_items": "raw_order_items",
    "order_payments": "raw_order_payments",
    "order_reviews": "raw_order_reviews",
    "orders": "raw_orders",
    "products": "raw_products",
    "sellers": "raw_sellers",
    "category_translation": "raw_category_translation",
}

# Payment types a clean payment row may carry, compared case-sensitively.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


@dataclass(frozen=True)
class Rule:
    """One declared rule on one column.

    ``kind`` is one of ``not_null``, ``unique``, ``min``, ``max``,
    ``allowed_values`` or ``parse`` (a strictly parsed timestamp column whose
    raw text must be a valid timestamp).  Nulls never break ``min``, ``max``
    or ``allowed_values``.
    """

    column: str
    kind: str
    value: object = None


@dataclass(frozen=True)
class Contract:
    table: str
    columns: tuple[tuple[str, str], ...]
    rules: tuple[Rule, ...]
    key: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _nn(*cols: str) -> tuple[Rule, ...]:
    return tuple(Rule(c, "not_null") for c in cols)


def _ge(value, *cols: str) -> tuple[Rule, ...]:
    return tuple(Rule(c, "min", value) for c in cols)


CONTRACTS: dict[str, Contract] = {
    "customers": Contract(
        "customers",
        RAW_TABLES["raw_customers"],
        _nn("customer_id") + (Rule("customer_id", "unique"),)
        + _nn("customer_unique_id", "customer_city", "customer_state")
        + _ge(1000, "customer_zip_code_prefix"),
        key=("customer_id",),
    ),
    "geolocation": Contract(
        "geolocation",
        RAW_TABLES["raw_geolocation"],
        _nn("geolocation_lat") + (Rule("geolocation_lat", "min", -90.0), Rule("geolocation_lat", "max", 90.0))
        + _nn("geolocation_lng") + (Rule("geolocation_lng", "min", -180.0), Rule("geolocation_lng", "max", 180.0))
        + _nn("geolocation_city", "geolocation_state")
        + _ge(1000, "geolocation_zip_code_prefix"),
    ),
    "order_items": Contract(
        "order_items",
        (
            ("order_id", "string"),
            ("order_item_id", "bigint"),
            ("product_id", "string"),
            ("seller_id", "string"),
            ("shipping_limit_date", "timestamp_ntz"),
            ("price", "double"),
            ("freight_value", "double"),
            ("total_price", "double"),
            ("profit_margin", "double"),
            ("delivery_time_days", "double"),
            ("payment_installments", "bigint"),
        ),
        _nn("order_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
        + (Rule("shipping_limit_date", "parse"),)
        + _ge(0, "price", "freight_value") + _ge(1, "order_item_id"),
    ),
    "order_payments": Contract(
        "order_payments",
        RAW_TABLES["raw_order_payments"],
        _nn("order_id", "payment_value") + _ge(0, "payment_value")
        + (Rule("payment_type", "allowed_values", PAYMENT_TYPES),)
        + _ge(1, "payment_sequential", "payment_installments"),
    ),
    "order_reviews": Contract(
        "order_reviews",
        (
            ("review_id", "string"),
            ("order_id", "string"),
            ("review_score", "bigint"),
            ("review_comment_title", "string"),
            ("review_comment_message", "string"),
            ("review_creation_date", "timestamp_ntz"),
            ("review_answer_timestamp", "timestamp_ntz"),
        ),
        _nn("review_id") + (Rule("review_id", "unique"),) + _nn("order_id", "review_creation_date")
        + (Rule("review_score", "min", 1), Rule("review_score", "max", 5))
        + (Rule("review_creation_date", "parse"), Rule("review_answer_timestamp", "parse")),
        key=("review_id",),
    ),
    "orders": Contract(
        "orders",
        (
            ("order_id", "string"),
            ("customer_id", "string"),
            ("order_status", "string"),
            ("order_purchase_timestamp", "timestamp_ntz"),
            ("order_approved_at", "timestamp_ntz"),
            ("order_delivered_carrier_date", "timestamp_ntz"),
            ("order_delivered_customer_date", "timestamp_ntz"),
            ("order_estimated_delivery_date", "timestamp_ntz"),
        ),
        _nn("order_id") + (Rule("order_id", "unique"),)
        + _nn("customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"),
        key=("order_id",),
    ),
    "products": Contract(
        "products",
        (
            ("product_id", "string"),
            ("product_category_name", "string"),
            ("product_name_length", "double"),
            ("product_description_length", "double"),
            ("product_photos_qty", "bigint"),
            ("product_weight_g", "bigint"),
            ("product_length_cm", "bigint"),
            ("product_height_cm", "bigint"),
            ("product_width_cm", "bigint"),
        ),
        _nn("product_id") + (Rule("product_id", "unique"),)
        + _ge(0, "product_name_length", "product_description_length", "product_photos_qty",
              "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
        key=("product_id",),
    ),
    "sellers": Contract(
        "sellers",
        RAW_TABLES["raw_sellers"],
        _nn("seller_id") + (Rule("seller_id", "unique"),) + _nn("seller_city", "seller_state")
        + _ge(1000, "seller_zip_code_prefix"),
        key=("seller_id",),
    ),
    "category_translation": Contract(
        "category_translation",
        RAW_TABLES["raw_category_translation"],
        _nn("product_category_name") + (Rule("product_category_name", "unique"),)
        + _nn("product_category_name_english"),
        key=("product_category_name",),
    ),
}

# Cleaning order of the independent tables; order_items depends on orders and
# payments and is cleaned after them.
INDEPENDENT_TABLES = (
    "customers", "geolocation", "order_payments", "order_reviews",
    "orders", "products", "sellers", "category_translation",
)


@dataclass(frozen=True)
class StarTable:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...]


_CUSTOMER_COLUMNS = RAW_TABLES["raw_customers"] + (("geolocation_lat", "double"), ("geolocation_lng", "double"))
_PRODUCT_COLUMNS = CONTRACTS["products"].columns + (("product_category_name_english", "string"),)
_FACT_COLUMNS = (
    ("order_id", "string"),
    ("order_item_id", "bigint"),
    ("product_id", "string"),
    ("seller_id", "string"),
    ("customer_id", "string"),
    ("purchase_date_id", "int"),
    ("delivery_date_id", "int"),
    ("price", "double"),
    ("freight_value", "double"),
    ("total_price", "double"),
    ("profit_margin", "double"),
    ("delivery_time", "int"),
    ("payment_installments", "bigint"),
)
_DATE_COLUMNS = (
    ("date", "date"),
    ("date_id", "int"),
    ("year", "int"),
    ("month", "int"),
    ("day", "int"),
    ("quarter", "int"),
    ("day_of_week", "int"),
    ("is_weekend", "int"),
)

STAR_TABLES: dict[str, StarTable] = {
    "dim_date": StarTable("dim_date", _DATE_COLUMNS, ("date_id",), tuple(c for c, _ in _DATE_COLUMNS)),
    "dim_customers": StarTable(
        "dim_customers", _CUSTOMER_COLUMNS, ("customer_id",),
        tuple(c for c, _ in RAW_TABLES["raw_customers"])),
    "dim_products": StarTable("dim_products", _PRODUCT_COLUMNS, ("product_id",), ()),
    "dim_sellers": StarTable(
        "dim_sellers", RAW_TABLES["raw_sellers"], ("seller_id",),
        tuple(c for c, _ in RAW_TABLES["raw_sellers"])),
    "fact_order_items": StarTable(
        "fact_order_items", _FACT_COLUMNS, ("order_id", "order_item_id"),
        tuple(c for c, _ in _FACT_COLUMNS if c not in ("delivery_date_id", "delivery_time", "payment_installments"))),
}

STAR_ORDER = ("dim_date", "dim_customers", "dim_products", "dim_sellers", "fact_order_items")

# Declared text widths, in characters, of warehouse text columns.
TEXT_WIDTHS = {
    "customer_id": 50, "customer_unique_id": 50, "seller_id": 50, "product_id": 50, "order_id": 50,
    "customer_city": 100, "seller_city": 100, "product_category_name": 100,
    "product_category_name_english": 100,
    "customer_state": 2, "seller_state": 2,
}


def ddl(columns: tuple[tuple[str, str], ...]) -> str:
    """A Spark DDL schema string, every field nullable."""
    return ", ".join(f"`{c}` {t}" for c, t in columns)
