"""Load CSV payment exports from the legacy till system."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.kinds import MONEY, TEXT, TIME
from tillhouse.model.warehouse import Warehouse
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.csv import LOADED, parse_lines

TILL_PAYMENT_COLUMNS = {
    "payment_id": TEXT,
    "order_id": TEXT,
    "payment_method_id": TEXT,
    "amount_paid": MONEY,
    "payment_date": TIME,
    "status": TEXT,
    "notes": TEXT,
}


def load_till_payments(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite `till_payments` with the valid lines and quarantine the rest.

    `lines` has `file_name`, `line_no` and `line_text`, as returned by `sources.csv.read_lines`.
    Returns every data line with its outcome and typed columns.
    """
    parsed = materialize(parse_lines(lines, TILL_PAYMENT_COLUMNS))
    is_valid = col("outcome") == LOADED
    rejected = parsed.where(~is_valid).select(
        "file_name", "line_no", "outcome", "line_text"
    )
    warehouse.quarantine("till_payment_lines").replace(rejected)
    warehouse.publish(
        "till_payments", parsed.where(is_valid).select(*TILL_PAYMENT_COLUMNS)
    )
    return parsed
