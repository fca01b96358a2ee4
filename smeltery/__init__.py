"""Smeltery: a bronze, silver and gold sales warehouse on Spark.

Raw CRM and ERP feeds are ingested as text (bronze), cleansed and typed (silver) and published as a
star schema (gold). See the README for an overview of the packages.
"""

__version__ = "0.1.0"
