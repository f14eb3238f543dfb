"""The state of the dashboard's filter controls."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_date_range

ALL = "All"

# Maps each text filter to its star schema column, ordered from most to least selective.
FILTER_COLUMNS = {
    "product_name": "product_name",
    "customer_name": "full_name",
    "brand": "product_brand",
    "category": "product_category",
}


@dataclass(frozen=True)
class SalesFilter:
    """Four text filters, where ``All`` means no filter, and an inclusive date range.

    Filters match names exactly, so products or customers with the same name are combined. Values
    are compared as literals and never interpolated into SQL. A date of ``None`` is unbounded.
    """

    product_name: str = ALL
    customer_name: str = ALL
    category: str = ALL
    brand: str = ALL
    start_date: dt.date | None = None
    end_date: dt.date | None = None

    @property
    def choices(self) -> dict[str, str]:
        """The active text filters, as a mapping of star schema column to required value."""
        values = {
            column: getattr(self, filter_name)
            for filter_name, column in FILTER_COLUMNS.items()
        }
        return {
            column: value
            for column, value in values.items()
            if value not in (ALL, None)
        }

    @property
    def names_customer(self) -> bool:
        """Whether the customer filter is active. This filter is usually highly selective."""
        return FILTER_COLUMNS["customer_name"] in self.choices

    def on_dates(self) -> Column:
        """Return a predicate that checks whether ``date`` is within the selected range."""
        return in_date_range(F.col("date"), self.start_date, self.end_date)


NO_FILTER = SalesFilter()
