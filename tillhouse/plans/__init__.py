"""Retail pipelines and business rules, from the six source feeds to the data marts and reports."""
