"""Table definitions and schemas for the shop's operational tables and its warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(38, 4)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from a SQL expression, with one directory per value."""

    column: str
    kind: DataType
    expression: str


BY_MONTH = Partitioning("month_start", DATE, "trunc(date, 'month')")
# Bucket by id range, since orders that arrive together usually have adjacent ids.
BY_ORDER_BUCKET = Partitioning(
    "order_bucket", ID, "pmod(shiftright(order_id, 16), 4096)"
)


@dataclass(frozen=True)
class Table:
    """A table's name, schema and file layout.

    If ``dated_by`` is set, rewritten rows are clustered by that column, so later updates to recent
    rows touch few files. If ``partitioning`` is set, files are sorted by the first column.
    """

    name: str
    schema: StructType
    dated_by: str | None = None
    partitioning: Partitioning | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` by name and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )


@dataclass(frozen=True, kw_only=True)
class ShopTable(Table):
    """An operational table that is also exchanged as a CSV file and as a Parquet snapshot."""

    csv_name: str
    snapshot_name: str

    @property
    def key(self) -> str:
        """The primary key column. The source does not enforce it: ids can be null or duplicated."""
        return self.columns[0]


_CUSTOMER_COLUMNS = dict(
    customer_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone_number=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    zip_code=TEXT,
)
_PRODUCT_COLUMNS = dict(
    product_id=ID,
    product_name=TEXT,
    product_description=TEXT,
    product_category=TEXT,
    product_brand=TEXT,
    product_price=MONEY,
    product_quantity=INT,
)

CUSTOMER = ShopTable(
    "customer",
    schema(**_CUSTOMER_COLUMNS),
    csv_name="customers.csv",
    snapshot_name="shop_customers",
)
PRODUCT = ShopTable(
    "product",
    schema(**_PRODUCT_COLUMNS),
    csv_name="products.csv",
    snapshot_name="shop_products",
)
ORDER = ShopTable(
    "order",
    schema(
        order_id=ID,
        customer_id=ID,
        order_date=DATE,
        order_status=TEXT,
        shipping_address=TEXT,
        billing_address=TEXT,
    ),
    csv_name="orders.csv",
    snapshot_name="shop_orders",
)
ORDER_ITEM = ShopTable(
    "order-item",
    schema(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        product_name=TEXT,
        product_price=MONEY,
        quantity=INT,
    ),
    csv_name="order-items.csv",
    snapshot_name="shop_order_items",
)
# Load order: every table comes after the tables it references.
SHOP_TABLES = (PRODUCT, CUSTOMER, ORDER, ORDER_ITEM)

CUSTOMER_UPDATES = Table(
    "customer_updates", schema(update_id=ID, **_CUSTOMER_COLUMNS, changed_at=TIMESTAMP)
)
PRODUCT_UPDATES = Table(
    "product_updates", schema(update_id=ID, **_PRODUCT_COLUMNS, changed_at=TIMESTAMP)
)
ORDER_UPDATES = Table(
    "order_updates",
    schema(
        update_id=ID,
        order_id=ID,
        order_status=TEXT,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
)
CSV_LINES = Table(
    "csv_lines", schema(folder_id=ID, file_name=TEXT, line_no=COUNT, line_text=TEXT)
)
DASHBOARD_FILTERS = Table(
    "dashboard_filters",
    schema(
        filter_id=ID,
        product_name=TEXT,
        customer_name=TEXT,
        category=TEXT,
        brand=TEXT,
        start_date=DATE,
        end_date=DATE,
    ),
)

CUSTOMER_DIM = Table(
    "customer_dim",
    schema(customer_id=ID, full_name=TEXT, phone_number=TEXT, email=TEXT, address=TEXT),
)
PRODUCT_DIM = Table(
    "product_dim",
    schema(
        product_id=ID,
        product_name=TEXT,
        product_brand=TEXT,
        product_category=TEXT,
        product_price=MONEY,
    ),
)
ORDER_DIM = Table(
    "order_dim",
    schema(
        order_id=ID,
        order_date=DATE,
        customer_id=ID,
        product_id=ID,
        order_status=TEXT,
        product_price=MONEY,
        quantity=INT,
    ),
    dated_by="order_date",
)
DATE_DIM = Table(
    "date_dim",
    schema(
        date=DATE,
        day=INT,
        month=INT,
        quarter=INT,
        year=INT,
        month_name=TEXT,
        dayName=TEXT,
        dayOfWeek=INT,
        dayOfMonth=TEXT,
    ),
)
SALES_FACT = Table(
    "sales_fact",
    schema(date=DATE, order_id=ID, product_id=ID, customer_id=ID, total_amount=MONEY),
    dated_by="date",
    partitioning=BY_MONTH,
)
WAREHOUSE_TABLES = (CUSTOMER_DIM, PRODUCT_DIM, ORDER_DIM, DATE_DIM, SALES_FACT)


def shop_table(name: str) -> ShopTable:
    """Look up an operational table by name."""
    for table in SHOP_TABLES:
        if table.name == name:
            return table
    raise ValueError(f"{name!r} is not one of {[table.name for table in SHOP_TABLES]}.")


@dataclass(frozen=True)
class Shop:
    """The four raw operational tables, before cleaning."""

    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def open(cls, read_table: Callable[[ShopTable], DataFrame]) -> Shop:
        """Load each table with ``read_table``, such as a table store or database reader."""
        return cls(*map(read_table, SHOP_TABLES))

    def tables(self) -> dict[ShopTable, DataFrame]:
        """Map each table definition to its DataFrame, in load order."""
        return dict(
            zip(SHOP_TABLES, (self.products, self.customers, self.orders, self.items))
        )


@dataclass(frozen=True)
class Warehouse:
    """The star schema: four dimension tables and the sales fact table."""

    customer_dim: DataFrame
    product_dim: DataFrame
    order_dim: DataFrame
    date_dim: DataFrame
    sales_fact: DataFrame

    @classmethod
    def open(cls, read_table: Callable[[Table], DataFrame]) -> Warehouse:
        """Load each table with ``read_table``, such as a table store or database reader."""
        return cls(*map(read_table, WAREHOUSE_TABLES))

    def tables(self) -> dict[Table, DataFrame]:
        """Map each table definition to its DataFrame, dimensions first."""
        return {table: getattr(self, table.name) for table in WAREHOUSE_TABLES}
