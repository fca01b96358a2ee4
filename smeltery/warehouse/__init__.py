"""Warehouse storage: tables, namespaces, load jobs and the load log."""

from smeltery.warehouse.layers import AUDIT, BRONZE, GOLD, SILVER, Warehouse
from smeltery.warehouse.tables import StoredTable

__all__ = ["AUDIT", "BRONZE", "GOLD", "SILVER", "StoredTable", "Warehouse"]
