"""Data quality: validation checks, raw data profiling and audits of the cleansing rules."""
