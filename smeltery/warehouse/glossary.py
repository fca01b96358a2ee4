"""Data dictionary for the star schema. Published views use these descriptions as column comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from smeltery.operators.rows import with_source_labels, union_all
from smeltery.plans.gold import StarSchema

GLOSSARY = {
    "dim_customers": {
        "customer_key": "Surrogate key. It is renumbered by every load.",
        "customer_id": "The CRM id of the customer.",
        "customer_number": "The number by which the CRM and the ERP both know the customer.",
        "first_name": "Given name.",
        "last_name": "Family name.",
        "country": "Country code from the ERP, or the delivered name where it has no code.",
        "marital_status": "Married, Single or n/a.",
        "gender": "Female, Male or n/a. The CRM decides, and the ERP fills its gaps.",
        "birthdate": "Date of birth from the ERP. Dates in the future are left out.",
        "create_date": "Date of the latest CRM row of the customer.",
    },
    "dim_products": {
        "product_key": "Surrogate key. It is renumbered by every load.",
        "product_id": "The CRM id of the current version of the product.",
        "product_number": "The number by which sales lines name the product.",
        "product_name": "Name, as the CRM spells it.",
        "category_id": "Category code, taken from the start of the CRM product key.",
        "category": "Top level of the product hierarchy.",
        "subcategory": "Second level of the product hierarchy.",
        "maintenance": "Whether products of the subcategory need maintenance.",
        "cost": "Unit cost in whole currency units; 0 where it is unknown.",
        "product_line": "Mountain, Road, Touring, other Sales or n/a.",
        "start_date": "First day of the current version.",
    },
    "fact_sales": {
        "order_number": "The order that the line belongs to.",
        "product_key": "Key into dim_products; null if the product is unknown.",
        "customer_key": "Key into dim_customers; null if the customer is unknown.",
        "order_date": "Day of the order.",
        "shipping_date": "Day of shipping.",
        "due_date": "Day on which payment is due.",
        "sales_amount": "Amount of the line in whole currency units, after repair.",
        "quantity": "Units ordered.",
        "price": "Unit price in whole currency units, after repair.",
    },
}


def data_catalog(star: StarSchema) -> DataFrame:
    """Profile each gold column (type, description, null count, min/max) in one scan per table."""

    def profile_column(
        table: str, position: int, column: str, data_type: str
    ) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            F.min(column).cast("string").alias("min_value"),
            F.max(column).cast("string").alias("max_value"),
            lit(GLOSSARY[table][column]).alias("description"),
        )

    def profile_table(table: str) -> DataFrame:
        df = getattr(star, table)
        profiles = (
            profile_column(table, position, *field)
            for position, field in enumerate(df.dtypes, 1)
        )
        summary_df = df.agg(array(*profiles).alias("entries"))
        return with_source_labels(
            summary_df.select(inline("entries")), table_name=table
        )

    return union_all(map(profile_table, GLOSSARY))
