"""Analytical reports on the data exposed by the star schema.

Each report takes a silver layer, stored or computed on the fly, and joins only the tables it needs
(see ``smeltery.plans.lines``). Results are equivalent to aggregating the denormalized sales table.
"""
