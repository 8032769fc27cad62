"""Jobs and reports built from sources, functions and operators.

Each public function takes ``(spark, folder)`` where ``folder`` holds the
landed Parquet tables, and returns a lazy DataFrame.
"""
