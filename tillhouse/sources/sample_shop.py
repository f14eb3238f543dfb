"""Generate synthetic shop data of any size for demos and load tests.

Every value is a deterministic function of the seed and the row id. Tables are therefore generated
in parallel without a shuffle, and an item can derive its product's name and price without a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.functions.draws import RowRandom
from tillhouse.schemas import CUSTOMER, MONEY, ORDER, ORDER_ITEM, PRODUCT, Shop

# The ranges that generated values are sampled from.
CATEGORIES = ("PC", "Phones", "Headphones", "Watches")
BRANDS = ("Arvelo", "Kintra", "Norvex", "Sulimo")
STATUSES = ("Completed", "Shipped", "Delivered", "Pending")
PRICE_CENTS = (100_00, 2000_00)
STOCK_RANGE = (1, 100)
QUANTITY_RANGE = (1, 5)
FIRST_ORDER_DATE = dt.date(2020, 1, 1)
LAST_ORDER_DATE = dt.date(2023, 12, 31)

# Components of synthetic names, addresses and descriptions.
_SYLLABLES = (
    "ba",
    "del",
    "fi",
    "gor",
    "hu",
    "ka",
    "lin",
    "mo",
    "pra",
    "ris",
    "sol",
    "tu",
    "ven",
)
_STREET_KINDS = ("Street", "Road", "Lane", "Avenue", "Court")
_STATES = ("Eastmark", "Highvale", "Lakemoor", "Northreach", "Southfen", "Westholm")
_QUALITIES = ("Compact", "Durable", "Light", "Quiet", "Rugged", "Slim")
_USES = ("gaming", "home", "school", "sport", "travel", "work")


def generate_shop(
    spark: SparkSession, customers: int, products: int, orders: int, seed: int = 0
) -> Shop:
    """Generate fully populated tables with ids from 1, valid foreign keys and one item per order."""
    if min(customers, products, orders) < 0 or (
        orders and not (customers and products)
    ):
        raise ValueError(
            "Row counts cannot be negative, and orders need customers and products."
        )

    def generate_ids(count: int, name: str) -> DataFrame:
        return spark.range(1, count + 1).toDF(name)

    return Shop(
        products=PRODUCT.conform(
            _generate_products(generate_ids(products, "product_id"), seed)
        ),
        customers=CUSTOMER.conform(
            _generate_customers(generate_ids(customers, "customer_id"), seed)
        ),
        orders=ORDER.conform(
            _generate_orders(generate_ids(orders, "order_id"), customers, seed)
        ),
        items=ORDER_ITEM.conform(
            _generate_items(generate_ids(orders, "order_id"), products, seed)
        ),
    )


def _generate_customers(ids: DataFrame, seed: int) -> DataFrame:
    rng = RowRandom(seed, "customer_id")
    customers = ids.withColumns(
        {name: _random_word(rng, name) for name in ("first_name", "last_name")}
    )
    email = F.format_string(
        "%s.%s%d@example.com", "first_name", "last_name", "customer_id"
    )
    phone = F.format_string(
        "%d-555-01%02d", rng.integer("area", 200, 999), rng.integer("line", 0, 99)
    )
    return customers.withColumns(
        {"email": F.lower(email), "phone_number": phone, **_address_parts(rng, "home")}
    )


def _generate_products(ids: DataFrame, seed: int) -> DataFrame:
    rng = RowRandom(seed, "product_id")
    return ids.withColumns(
        {
            "product_name": _random_word(rng, "product"),
            "product_description": F.format_string(
                "%s model made for %s.",
                rng.choice("quality", _QUALITIES),
                rng.choice("use", _USES),
            ),
            "product_category": rng.choice("category", CATEGORIES),
            "product_brand": rng.choice("brand", BRANDS),
            "product_price": rng.integer("cents", *PRICE_CENTS).cast(MONEY) / 100,
            "product_quantity": rng.integer("stock", *STOCK_RANGE),
        }
    )


def _generate_orders(ids: DataFrame, num_customers: int, seed: int) -> DataFrame:
    rng = RowRandom(seed, "order_id")
    day_offset = rng.integer("day", 0, (LAST_ORDER_DATE - FIRST_ORDER_DATE).days)
    return ids.withColumns(
        {
            "customer_id": rng.integer("buyer", 1, num_customers),
            "order_date": F.date_add(
                date_literal(FIRST_ORDER_DATE), day_offset.cast("int")
            ),
            "order_status": rng.choice("status", STATUSES),
            "shipping_address": F.concat_ws(
                ", ", *_address_parts(rng, "shipping").values()
            ),
            "billing_address": F.concat_ws(
                ", ", *_address_parts(rng, "billing").values()
            ),
        }
    )


def _generate_items(ids: DataFrame, num_products: int, seed: int) -> DataFrame:
    rng = RowRandom(seed, "order_id")
    items = ids.withColumns(
        {
            "order_item_id": F.col("order_id"),
            "product_id": rng.integer("bought", 1, num_products),
            "quantity": rng.integer("quantity", *QUANTITY_RANGE),
        }
    )
    return _generate_products(items, seed)


def _random_word(rng: RowRandom, label: str) -> Column:
    """Generate a capitalised three-syllable word."""
    return F.concat(
        rng.choice(
            f"{label} start", [syllable.capitalize() for syllable in _SYLLABLES]
        ),
        rng.choice(f"{label} middle", _SYLLABLES),
        rng.choice(f"{label} end", _SYLLABLES),
    )


def _address_parts(rng: RowRandom, label: str) -> dict[str, Column]:
    return {
        "address": F.concat_ws(
            " ",
            rng.integer(f"{label} number", 1, 999).cast("string"),
            _random_word(rng, f"{label} street"),
            rng.choice(f"{label} street kind", _STREET_KINDS),
        ),
        "city": _random_word(rng, f"{label} city"),
        "state": rng.choice(f"{label} state", _STATES),
        "zip_code": F.lpad(
            rng.integer(f"{label} zip", 1, 99_999).cast("string"), 5, "0"
        ),
    }
