"""The customer record, its column groups and the schemas of the tables built from it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# The fields of an exported customer record, in export order.
RECORD_FIELDS = (
    "customer_id",
    "days_since_first_order",
    "days_since_last_order",
    "is_newsletter_subscriber",
    "orders",
    "items",
    "cancels",
    "returns",
    "different_addresses",
    "shipping_addresses",
    "devices",
    "vouchers",
    "cc_payments",
    "paypal_payments",
    "afterpay_payments",
    "apple_payments",
    "female_items",
    "male_items",
    "unisex_items",
    "wapp_items",
    "wftw_items",
    "mapp_items",
    "wacc_items",
    "macc_items",
    "mftw_items",
    "wspt_items",
    "mspt_items",
    "curvy_items",
    "sacc_items",
    "msite_orders",
    "desktop_orders",
    "android_orders",
    "ios_orders",
    "other_device_orders",
    "work_orders",
    "home_orders",
    "parcelpoint_orders",
    "other_collection_orders",
    "average_discount_onoffer",
    "average_discount_used",
    "revenue",
)
TEXT_FIELDS = ("is_newsletter_subscriber",)
DOUBLE_FIELDS = ("average_discount_onoffer", "average_discount_used", "revenue")
FIELD_TYPES = (
    dict.fromkeys(RECORD_FIELDS, "bigint")
    | dict.fromkeys(TEXT_FIELDS, "string")
    | dict.fromkeys(DOUBLE_FIELDS, "double")
)
NUMERIC_FIELDS = tuple(
    f for f in RECORD_FIELDS if f not in ("customer_id", *TEXT_FIELDS)
)

# Ids shared by multiple people: all guest checkouts are exported under a single id.
SHARED_IDS = (1001,)

FIRST_AGE = "days_since_first_order"
LAST_AGE = "days_since_last_order"

# Lifetime totals. Unlike the two age columns, they change only with customer activity.
TOTAL_COLUMNS = (
    "orders",
    "items",
    "cc_payments",
    "female_items",
    "male_items",
    "desktop_orders",
    "android_orders",
    "ios_orders",
    "revenue",
)
CORE_COLUMNS = ("customer_id", FIRST_AGE, LAST_AGE, *TOTAL_COLUMNS)

PAYMENT_FLAGS = (
    "cc_payments",
    "paypal_payments",
    "afterpay_payments",
    "apple_payments",
)
GENDER_ITEM_COLUMNS = ("female_items", "male_items", "unisex_items")
CATEGORY_COLUMNS = tuple(
    f for f in RECORD_FIELDS if f.endswith("_items") and f not in GENDER_ITEM_COLUMNS
)
DEVICE_COLUMNS = (
    "msite_orders",
    "desktop_orders",
    "android_orders",
    "ios_orders",
    "other_device_orders",
)
DELIVERY_COLUMNS = (
    "work_orders",
    "home_orders",
    "parcelpoint_orders",
    "other_collection_orders",
)


def get_layer_columns(extra_columns: Iterable[str] = ()) -> list[str]:
    """Return the core columns plus any record fields in ``extra_columns``, in export order."""
    selected = {*CORE_COLUMNS, *extra_columns}
    return [name for name in RECORD_FIELDS if name in selected]


def build_ddl(fields: Iterable[str], **type_overrides: str) -> str:
    """Build a DDL schema string for record fields; keyword arguments override default types."""
    types = FIELD_TYPES | type_overrides
    return ", ".join(f"{name} {types[name]}" for name in fields)


def build_update_schema(id_type: str = "bigint") -> str:
    """Build the DDL schema for update records with the given ``customer_id`` type."""
    return (
        "update_id bigint, exported_at timestamp_ntz, received_at timestamp_ntz, "
        f"source_system string, {build_ddl(CORE_COLUMNS, customer_id=id_type)}"
    )


RECORD_SCHEMA = build_ddl(RECORD_FIELDS)
BRONZE_SCHEMA = build_ddl(CORE_COLUMNS)
SILVER_SCHEMA = build_ddl(CORE_COLUMNS, days_since_last_order="double")
ARCHIVE_SCHEMA = (
    "archive_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary"
)
LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, received_at timestamp_ntz, line_text string"
SERIES_SCHEMA = (
    "line_id bigint, export_no bigint, received_at timestamp_ntz, line_text string"
)
UPDATE_SCHEMA = build_update_schema()


class MissingFieldsError(ValueError):
    """Raised when the input is missing required fields; ``fields`` lists all of them."""

    def __init__(self, fields: Iterable[str]):
        self.fields = tuple(fields)
        super().__init__(f"the input has no field named {', '.join(self.fields)}")


def require_record_fields(names: Iterable[str]) -> None:
    """Raise ``MissingFieldsError`` listing any ``names`` that are not in the record schema."""
    if unknown := [name for name in names if name not in RECORD_FIELDS]:
        raise MissingFieldsError(unknown)


def select_required_columns(
    df: DataFrame, columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Select ``columns`` in order, or raise ``MissingFieldsError`` listing all missing ones."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingFieldsError(missing)
    return df.selectExpr(*(f"`{name}`" for name in columns))
