"""A synthetic retail dataset small enough to calculate every expected report by hand."""

from tests.feeds import make_raw_record


def changed(pk: str, day: str, **fields) -> dict:
    """Build a raw record that was both updated and extracted on the given day."""
    return make_raw_record(pk, day, updatedAt=f"{day}T00:00:00Z", **fields)


def sent(pk: str, extracted_at: str = "2025-12-01", **fields) -> dict:
    return make_raw_record(pk, extracted_at, **fields)


def line(pk, order, product_id, quantity, unit_price, line_total, **fields) -> dict:
    amounts = {"quantity": quantity, "unitPrice": unit_price, "lineTotal": line_total}
    return sent(pk, orderId=order, productId=product_id, **amounts, **fields)


def order(pk, customer_id, store_id, ordered_at, **fields) -> dict:
    return sent(
        pk, customerId=customer_id, storeId=store_id, orderedAt=ordered_at, **fields
    )


def _make_payment(pk, order_id, customer_id, method_id, amount, status, day) -> dict:
    foreign_keys = {
        "orderId": order_id,
        "customerId": customer_id,
        "paymentMethodId": method_id,
    }
    return sent(
        pk, **foreign_keys, amountPaid=amount, status=status, paidAt=f"{day}T12:00:00Z"
    )


def _make_tea_stock_movement(movement_type, quantity, day) -> dict:
    fields = {
        "movementType": movement_type,
        "quantity": quantity,
        "movedAt": f"{day}T08:00:00Z",
    }
    return sent(day, productId="tea", storeId="S1", **fields)


TABLES = {
    "raw_stores": [
        sent("S1", name="Main", city="Lagos"),
        sent("S2", name="Mall", city="Abuja"),
    ],
    "raw_employees": [sent("E1", role="cashier")],
    "raw_payment_methods": [
        sent("M1", name="Card", isDigital=True),
        sent("M2", name="Cash"),
    ],
    "raw_customers": [
        changed("ann", "2024-01-01", segment="retail"),
        changed("ann", "2025-10-01", segment="vip"),
        changed("bob", "2024-01-01", segment="retail"),
    ],
    "raw_products": [
        changed("tea", "2024-01-01", category="food", costPrice=4, sellingPrice=10),
        changed("tea", "2025-11-10", category="food", costPrice=5, sellingPrice=12),
        changed("mug", "2024-12-01", category="home", costPrice=2, sellingPrice=5),
        changed("mug", "2025-06-01", category="home", costPrice=2, sellingPrice=6),
        changed("mug", "2025-11-20", category="home", isDeleted=True),
    ],
    "raw_orders": [
        # Placed on a Monday, before the mug's first version takes effect.
        order(
            *("O1", "ann", "S1", "2024-11-04T10:00:00Z"),
            employeeId="E1",
            paidAt="2024-11-04T10:30:00Z",
            shippedAt="2024-11-05T10:30:00Z",
            deliveredAt="2024-11-06T10:03:00Z",
        ),
        # Placed on a Monday, exactly when the tea price increase takes effect.
        order("O2", "ann", "S1", "2025-11-10T00:00:00Z", employeeId="E1"),
        # Still Sunday in UTC, so the previous tea price applies.
        order("O3", "bob", "S2", "2025-11-10T00:30:00+01:00", totalAmount=11),
        order(
            "O4",
            "bob",
            "S2",
            "2025-11-12T09:00:00Z",
            cancelledAt="2025-11-12T10:00:00Z",
        ),
    ],
    "raw_order_items": [
        line("L1", "O1", "tea", 2, 10, 20),
        line("L2", "O1", "mug", 1, 5, 5),
        line("L3", "O2", "tea", 4, 12, 36, discountPct=25),
        line("L4", "O2", "mug", 1, 6, 6),
        line("L5", "O3", "tea", 1, 11, 11),
        line("L6", "O4", "tea", 9, 10, 90),
    ],
    "raw_payments": [
        _make_payment("P1", "O1", "ann", "M1", 25, "completed", "2024-11-04"),
        _make_payment("P2", "O2", "ann", "M1", 42, "completed", "2025-11-10"),
        _make_payment("P3", "O2", "ann", "M2", -6, "refund", "2025-11-11"),
        _make_payment("P4", "O3", "bob", "M2", 0, "pending", "2025-11-10"),
        _make_payment("P5", "O4", "bob", "M2", -9, "failed", "2025-11-12"),
    ],
    "raw_inventory_movements": [
        _make_tea_stock_movement("IN", 4, "2025-11-01"),
        _make_tea_stock_movement("OUT", 4, "2025-11-10"),
        _make_tea_stock_movement("IN", 6, "2025-11-21"),
    ],
}
