"""A retail lakehouse on plain PySpark, from landing files to Bronze, Silver, Gold and reports."""
