"""The six source feeds and their explicit schemas. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Feed:
    """A source table definition. Its bronze and silver tables share the same name.

    ``columns`` lists the source columns in file order, ``silver_schema`` is the typed schema, and
    ``delta`` names the feed's table of incremental changes, if it has one.
    """

    name: str
    columns: tuple[str, ...]
    silver_schema: str
    delta: str | None = None

    @property
    def bronze_schema(self) -> str:
        """The all-string DDL schema, which keeps malformed values from failing ingestion."""
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def silver_columns(self) -> list[str]:
        """The column names in ``silver_schema``, in order."""
        return [field.split()[0] for field in self.silver_schema.split(",")]


CUSTOMERS = Feed(
    name="crm_cust_info",
    columns=(
        "cst_id",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
        "cst_create_date",
    ),
    silver_schema=(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    delta="crm_cust_delta",
)
PRODUCTS = Feed(
    name="crm_prd_info",
    columns=(
        "prd_id",
        "prd_key",
        "prd_nm",
        "prd_cost",
        "prd_line",
        "prd_start_dt",
        "prd_end_dt",
    ),
    silver_schema=(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date"
    ),
    delta="crm_prd_delta",
)
SALES = Feed(
    name="crm_sales_details",
    columns=(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_ship_dt",
        "sls_due_dt",
        "sls_sales",
        "sls_quantity",
        "sls_price",
    ),
    silver_schema=(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
    ),
    delta="crm_sales_delta",
)
EXTRAS = Feed(
    name="erp_cust_az12",
    columns=("cid", "bdate", "gen"),
    silver_schema="cid string, bdate date, gen string",
)
LOCATIONS = Feed(
    name="erp_loc_a101",
    columns=("cid", "cntry"),
    silver_schema="cid string, cntry string",
)
CATEGORIES = Feed(
    name="erp_px_cat_g1v2",
    columns=("id", "cat", "subcat", "maintenance"),
    silver_schema="id string, cat string, subcat string, maintenance string",
)

# The feeds of each source system, in load order.
CRM_FEEDS = (CUSTOMERS, PRODUCTS, SALES)
ERP_FEEDS = (EXTRAS, LOCATIONS, CATEGORIES)
FEEDS = CRM_FEEDS + ERP_FEEDS


class Layer:
    """The six tables of the bronze or silver layer, indexed by feed, e.g. ``silver[SALES]``.

    Tables are opened lazily, so a job depends only on the feeds that it reads.
    """

    def __init__(self, open_table: Callable[[Feed], DataFrame]):
        self._open_table = open_table
        self._tables: dict[Feed, DataFrame] = {}

    def __getitem__(self, feed: Feed) -> DataFrame:
        if feed not in self._tables:
            self._tables[feed] = self._open_table(feed)
        return self._tables[feed]

    def replacing(self, feed: Feed, df: DataFrame) -> Layer:
        """Return a new layer with the table for ``feed`` replaced by ``df``."""
        return Layer(
            lambda requested_feed: (
                df if requested_feed == feed else self[requested_feed]
            )
        )
