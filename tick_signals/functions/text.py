"""Display text for prices and signals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_text(price: Column) -> Column:
    """'$' and the price to two decimals with comma thousands separators.

    Rounding works on the double's exact binary value, halves to even
    (2.675 gives '$2.67'). NaN gives '$nan', infinities '$inf' and '$-inf';
    NULL stays NULL.
    """
    body = (
        F.when(F.isnan(price), F.lit("nan"))
        .when(price == F.lit(float("inf")), F.lit("inf"))
        .when(price == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.format_number(price, 2))
    )
    return F.concat(F.lit("$"), body)
