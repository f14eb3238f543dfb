"""Maintain the product dimension from the stream of catalogue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.changes import latest_changes
from tillhouse.plans.dimensions import product_dim
from tillhouse.schemas import PRODUCT, PRODUCT_DIM
from tillhouse.sources.store import LoadTransaction, TableStore
from tillhouse.streaming.sink import build_store_writer


def product_dim_writer(updates: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert each product's latest update, or delete the product if that update is incomplete.

    The streaming state retains the latest update even for deleted products, so a late-arriving
    older update cannot overwrite newer data or reinsert a deleted product.
    """

    def upsert_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        load.upsert(PRODUCT_DIM, batch_df.select("product_id"), product_dim(batch_df))

    latest_updates = latest_changes(updates, "product_id").select(*PRODUCT.columns)
    return build_store_writer(
        latest_updates, store, "product_dim", upsert_batch, stateful=True
    )
