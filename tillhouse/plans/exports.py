"""Export the warehouse to a relational database."""

from __future__ import annotations

from tillhouse.schemas import Warehouse
from tillhouse.sources.database import Database
from tillhouse.sources.store import TableStore


class ExportError(RuntimeError):
    """A table export failed. The target table is unchanged, and the export is safe to retry."""

    def __init__(self, table_name: str):
        super().__init__(f"Copying {table_name} to the database failed.")
        self.table_name = table_name


def export_warehouse(store: TableStore, database: Database) -> Warehouse:
    """Overwrite each of the five tables atomically, fact table last, and read them back."""
    for table, df in store.view().warehouse().tables().items():
        try:
            database.replace(table, df)
        except Exception as error:
            raise ExportError(table.name) from error
    return Warehouse.open(database.read)
