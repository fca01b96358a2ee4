"""Compare the dimensions of the conformed star schema with those of the base star schema."""

from __future__ import annotations

import pytest

from smeltery.plans.conformed import conformed_star
from smeltery.plans.gold import star_schema
from smeltery.plans.silver import cleanse
from smeltery.sources.extracts import read_extracts
from smeltery.sources.feeds import SALES


@pytest.fixture(scope="module")
def silver(spark, awkward):
    return cleanse(read_extracts(spark, awkward))


@pytest.fixture(scope="module")
def stars(silver):
    return conformed_star(silver), star_schema(silver)


@pytest.mark.parametrize(
    ("dimension", "key", "sales_key"),
    [
        ("dim_customers", "customer_id", "sls_cust_id"),
        ("dim_products", "product_number", "sls_prd_key"),
    ],
)
def test_each_key_has_one_source_row_or_inferred_member(
    silver, stars, dimension, key, sales_key
):
    conformed_rows, base_rows = (getattr(star, dimension).collect() for star in stars)
    dimension_keys = {row[key] for row in base_rows}
    referenced_keys = {row[sales_key] for row in silver[SALES].collect()}
    non_inferred_rows = [row for row in conformed_rows if not row.is_inferred]

    assert len(base_rows) > len(dimension_keys)
    assert sorted(row[key] for row in non_inferred_rows) == sorted(dimension_keys)
    assert {row[1:-1] for row in non_inferred_rows} <= {row[1:] for row in base_rows}
    assert {
        row[key] for row in conformed_rows if row.is_inferred
    } == referenced_keys - dimension_keys | {None}


def test_customer_deduplication_preserves_populated_erp_attributes(stars):
    for condition in ("birthdate IS NOT NULL", "country != 'n/a'"):
        conformed_ids, base_ids = (
            {row.customer_id for row in star.dim_customers.filter(condition).collect()}
            for star in stars
        )
        assert conformed_ids == base_ids
