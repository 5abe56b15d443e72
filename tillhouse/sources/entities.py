"""Staging schemas for the nine entities in the retail feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.kinds import BOOL, DATE, DEGREES, INT, MONEY, PCT, TIME
from tillhouse.sources.payloads import Field, read_fields


@dataclass(frozen=True)
class DerivedColumn:
    """A staging column computed by a SQL expression; `needs` lists the columns it depends on."""

    column: str
    sql: str
    needs: tuple[str, ...] = ()


@dataclass(frozen=True)
class Entity:
    """The source-to-staging mapping for one record type.

    `id_column` is the primary key column in staging, and `key_field` is the payload field holding
    that key. `columns` define the staging view. `extras` and `stated_id` (the payload's own ID) are
    read only on request. Marts append `mart_extras` to their standard columns.
    """

    name: str
    id_column: str
    key_field: str
    columns: tuple[Field | DerivedColumn, ...]
    extras: tuple[Field, ...] = ()
    stated_id: Field = Field("id", "source_id")
    mart_extras: tuple[str, ...] = ()

    @property
    def fields(self) -> dict[str, Field]:
        """The payload fields, keyed by staging column name."""
        specs = (*self.columns, self.stated_id, *self.extras)
        return {spec.column: spec for spec in specs if isinstance(spec, Field)}

    @property
    def view_columns(self) -> list[str]:
        """The staging view's columns, excluding the ID column."""
        return [*(spec.column for spec in self.columns), "extracted_at"]

    @property
    def all_columns(self) -> list[str]:
        """All columns available for staging, excluding the ID column."""
        return list(dict.fromkeys([*self.view_columns, *self.fields]))

    @property
    def key_candidates(self) -> list[str]:
        """The payload fields that may hold the primary key, in order of preference."""
        return list(
            dict.fromkeys([self.key_field, "id", self.key_field.removesuffix("_id")])
        )

    def stage(self, raw_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Parse raw rows into the ID and typed `columns` (default: the staging view's columns).

        `columns` may include `delivery_id` if the raw log has that column.
        """
        requested_columns = list(columns or self.view_columns)
        sequence_columns = {"delivery_id"} & set(requested_columns)
        if (
            unknown_columns := set(requested_columns)
            - set(self.all_columns)
            - sequence_columns
        ):
            raise ValueError(
                f"{self.name} have no column {', '.join(sorted(unknown_columns))}"
            )
        derived = {
            spec.column: spec
            for spec in self.columns
            if isinstance(spec, DerivedColumn) and spec.column in requested_columns
        }
        required_columns = {
            *requested_columns,
            *(name for spec in derived.values() for name in spec.needs),
        }
        fields = [
            field for name, field in self.fields.items() if name in required_columns
        ]
        envelope_exprs = [
            f"pk AS {self.id_column}",
            "_extracted_at AS extracted_at",
            *sequence_columns,
        ]
        return read_fields(raw_df, fields, envelope_exprs).selectExpr(
            self.id_column,
            *(
                f"{derived[name].sql} AS {name}" if name in derived else name
                for name in requested_columns
            ),
        )


# Known source values, and the flags assigned to payments during staging.
SEGMENTS = ("retail", "wholesale", "vip", "online", "corporate")
ORDER_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PAYMENT_FLAGS = ("valid", "zero_amount", "unexplained_negative")
MOVEMENT_TYPES = ("IN", "OUT", "ADJUSTMENT")

_AUDIT_TIMESTAMPS = (
    Field("createdAt", "created_at", TIME),
    Field("updatedAt", "updated_at", TIME),
)
_SOFT_DELETE = Field("isDeleted", "is_deleted", BOOL, default="false")
_LOCATION = (Field("lat", "lat", DEGREES), Field("lon", "lon", DEGREES))

# Null amounts, and negative amounts with a null status, are not provably wrong and count as valid.
PAYMENT_FLAG = DerivedColumn(
    "payment_flag",
    """CASE WHEN amount_paid = 0 THEN 'zero_amount'
            WHEN amount_paid < 0 AND payment_status <> 'refund' THEN 'unexplained_negative'
            ELSE 'valid' END""",
    needs=("amount_paid", "payment_status"),
)

CUSTOMERS = Entity(
    "customers",
    id_column="customer_id",
    key_field="id",
    columns=(
        Field("firstName", "first_name"),
        Field("lastName", "last_name"),
        Field("email", "email"),
        Field("phone", "phone"),
        Field("segment", "segment"),
        Field("tier", "tier"),
        Field("address", "address"),
        Field("city", "city"),
        Field("state", "state"),
        _SOFT_DELETE,
        Field("effectiveFrom", "effective_from", TIME),
        Field("registeredAt", "registered_at", TIME),
        *_AUDIT_TIMESTAMPS,
    ),
    extras=_LOCATION,
)

PRODUCTS = Entity(
    "products",
    id_column="product_id",
    key_field="product_id",
    columns=(
        Field("sku", "sku"),
        Field("name", "product_name"),
        Field("category", "category"),
        Field("subCategory", "sub_category"),
        Field("brand", "brand"),
        Field("supplier", "supplier"),
        Field("costPrice", "cost_price", MONEY),
        Field("sellingPrice", "selling_price", MONEY),
        _SOFT_DELETE,
        Field("effectiveFrom", "effective_from", TIME),
        *_AUDIT_TIMESTAMPS,
    ),
    extras=(Field("isDeleted", "is_deleted_as_sent", BOOL),),
)

STORES = Entity(
    "stores",
    id_column="store_id",
    key_field="store_id",
    columns=(
        Field("name", "store_name"),
        Field("city", "city"),
        Field("state", "state"),
        Field("address", "address"),
        Field("phone", "phone"),
        Field("managerName", "manager_name"),
        Field("openedDate", "opened_date", DATE),
        *_AUDIT_TIMESTAMPS,
    ),
    extras=_LOCATION,
)

EMPLOYEES = Entity(
    "employees",
    id_column="employee_id",
    key_field="employee_id",
    columns=(
        Field("storeId", "store_id"),
        Field("firstName", "first_name"),
        Field("lastName", "last_name"),
        Field("email", "email"),
        Field("role", "role"),
        Field("hiredDate", "hired_date", DATE),
        _SOFT_DELETE,
        *_AUDIT_TIMESTAMPS,
    ),
)

PAYMENT_METHODS = Entity(
    "payment_methods",
    id_column="payment_method_id",
    key_field="payment_method_id",
    columns=(
        Field("name", "method_name"),
        Field("provider", "provider"),
        Field("isDigital", "is_digital", BOOL, default="false"),
        *_AUDIT_TIMESTAMPS,
    ),
)

ORDERS = Entity(
    "orders",
    id_column="order_id",
    key_field="order_id",
    columns=(
        Field("customerId", "customer_id"),
        Field("storeId", "store_id"),
        Field("employeeId", "employee_id"),
        Field("status", "status"),
        Field("discountCode", "discount_code"),
        Field("discountAmount", "discount_amount", MONEY),
        Field("totalAmount", "total_amount", MONEY),
        Field("orderedAt", "ordered_at", TIME),
        Field("paidAt", "paid_at", TIME),
        Field("shippedAt", "shipped_at", TIME),
        Field("deliveredAt", "delivered_at", TIME),
        Field("cancelledAt", "cancelled_at", TIME),
        DerivedColumn(
            "is_deleted", "cancelled_at IS NOT NULL", needs=("cancelled_at",)
        ),
        *_AUDIT_TIMESTAMPS,
    ),
)

ORDER_ITEMS = Entity(
    "order_items",
    id_column="order_item_id",
    key_field="order_item_id",
    columns=(
        Field("orderId", "order_id"),
        Field("productId", "product_id"),
        Field("quantity", "quantity", INT),
        Field("unitPrice", "unit_price", MONEY),
        Field("discountPct", "discount_pct", PCT, default="0"),
        Field("lineTotal", "line_total", MONEY),
        *_AUDIT_TIMESTAMPS,
    ),
)

PAYMENTS = Entity(
    "payments",
    id_column="payment_id",
    key_field="payment_id",
    columns=(
        Field("orderId", "order_id"),
        Field("customerId", "customer_id"),
        Field("paymentMethodId", "payment_method_id"),
        Field("amountPaid", "amount_paid", MONEY),
        Field("currency", "currency"),
        Field("status", "payment_status"),
        Field("paymentType", "payment_type"),
        Field("reference", "reference"),
        Field("paidAt", "paid_at", TIME),
        PAYMENT_FLAG,
        *_AUDIT_TIMESTAMPS,
    ),
)

INVENTORY_MOVEMENTS = Entity(
    "inventory_movements",
    id_column="movement_id",
    key_field="movement_id",
    columns=(
        Field("productId", "product_id"),
        Field("storeId", "store_id"),
        Field("movementType", "movement_type"),
        Field("quantity", "quantity", INT),
        Field("referenceId", "reference_id"),
        Field("referenceType", "reference_type"),
        Field("notes", "notes"),
        Field("movedAt", "moved_at", TIME),
        *_AUDIT_TIMESTAMPS,
    ),
)

ENTITIES = {
    entity.name: entity
    for entity in (
        CUSTOMERS,
        PRODUCTS,
        STORES,
        EMPLOYEES,
        PAYMENT_METHODS,
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        INVENTORY_MOVEMENTS,
    )
}
