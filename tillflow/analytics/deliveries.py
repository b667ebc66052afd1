"""Home delivery metrics by geographic area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.invoices import line_count


def area_rollup(invoices: DataFrame) -> DataFrame:
    """Aggregate home-delivered line items at the ``pin``, ``city``, ``state`` and ``all`` levels.

    Line item arrays are summed without exploding, so the rollup input has one row per invoice.
    """

    def build_sum_expr(field: str, zero_literal: str) -> str:
        return f"aggregate(InvoiceLineItems.{field}, {zero_literal}, (s, v) -> s + coalesce(v, 0))"

    per_invoice = (
        invoices.filter("DeliveryType = 'HOME'")
        .withColumn("items", line_count("InvoiceLineItems.ItemQty"))
        .filter("items > 0")
        .selectExpr(
            "DeliveryAddress.State",
            "DeliveryAddress.City",
            "DeliveryAddress.PinCode",
            "InvoiceNumber",
            "items",
            f"{build_sum_expr('ItemQty', '0L')} AS units",
            f"{build_sum_expr('TotalValue', '0D')} AS revenue",
        )
    )
    totals = per_invoice.rollup("State", "City", "PinCode").agg(
        F.expr(
            "array('pin', 'city', 'state', 'all')[bit_count(grouping_id())] AS level"
        ),
        F.expr("sum(items) AS line_rows"),
        F.expr("count(DISTINCT InvoiceNumber) AS invoices"),
        F.expr("sum(units) AS units"),
        F.expr("sum(revenue) AS revenue"),
    )
    return totals.selectExpr("level", "* EXCEPT (level)")
