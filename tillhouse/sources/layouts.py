"""Field mappings for the two source payload layouts: camelCase and snake_case.

Both map to the same staging columns, so every mart, check and report works on either. Columns
missing from a layout are null.
"""

from dataclasses import replace

from tillhouse.functions.kinds import BOOL, DATE, FRACTION, TIME
from tillhouse.functions.text import snake_case
from tillhouse.sources.entities import ENTITIES, DerivedColumn, Entity
from tillhouse.sources.payloads import Field

# Staging column -> source field, where the two names differ in the snake_case layout.
_SNAKE_CASE_RENAMES = {
    "products": {"selling_price": "unit_price"},
    "employees": {"hired_date": "hire_date"},
    "orders": {"ordered_at": "order_date"},
    "payments": {"paid_at": "payment_date", "payment_status": "status"},
}

# Columns missing from the snake_case layout.
_SNAKE_CASE_OMITTED_COLUMNS = {
    "customers": ("tier", "state", "registered_at"),
    "products": ("sub_category", "brand"),
    "stores": ("state", "phone", "manager_name", "created_at"),
    "employees": ("created_at",),
    "payment_methods": ("created_at",),
    "orders": ("discount_code", "cancelled_at", "created_at"),
    "order_items": ("created_at",),
    "payments": ("customer_id", "currency", "payment_type", "reference", "created_at"),
    "inventory_movements": ("reference_type", "notes", "created_at"),
}

# Fields that exist only in the snake_case layout.
_SNAKE_CASE_ADDED_FIELDS = {
    "stores": (Field("region", "region"), Field("manager_id", "manager_id")),
    "orders": (Field("pending_at", "pending_at", TIME),),
    "payments": (Field("notes", "notes"),),
}

# Columns populated differently in the snake_case layout. Orders have an explicit soft-delete flag,
# and an order with a null flag is not known to be a sale. Discounts are fractions, and inventory
# movements have a date rather than a timestamp.
_SNAKE_CASE_OVERRIDES = {
    "orders": (Field("is_deleted", "is_deleted", BOOL),),
    "order_items": (Field("discount_pct", "discount_pct", FRACTION),),
    "inventory_movements": (
        Field("movement_date", "movement_date", DATE),
        DerivedColumn(
            "moved_at",
            "timestamp_seconds(86400L * unix_date(movement_date))",
            needs=("movement_date",),
        ),
    ),
}


def _to_snake_case_entity(entity: Entity) -> Entity:
    renames = _SNAKE_CASE_RENAMES.get(entity.name, {})
    added_fields = _SNAKE_CASE_ADDED_FIELDS.get(entity.name, ())
    columns = {spec.column: spec for spec in entity.columns}
    for name in columns.keys() & entity.fields.keys():
        columns[name] = replace(columns[name], source=renames.get(name, name))
    for name in _SNAKE_CASE_OMITTED_COLUMNS[entity.name]:
        columns[name] = DerivedColumn(
            name, f"CAST(NULL AS {columns[name].kind.sql_type})"
        )
    columns |= {
        spec.column: spec
        for spec in (*_SNAKE_CASE_OVERRIDES.get(entity.name, ()), *added_fields)
    }
    return replace(
        entity,
        key_field=entity.id_column,
        columns=tuple(columns.values()),
        extras=tuple(
            replace(spec, source=snake_case(spec.source)) for spec in entity.extras
        ),
        stated_id=replace(entity.stated_id, source=entity.id_column),
        mart_extras=tuple(spec.column for spec in added_fields),
    )


LAYOUTS = {
    "camel_case": ENTITIES,
    "snake_case": {
        name: _to_snake_case_entity(entity) for name, entity in ENTITIES.items()
    },
}
