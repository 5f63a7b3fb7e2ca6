"""Jobs that write tables: ingest, clean, model, validate, export and serve.

Every job is idempotent and can be rerun after a failure without losing or duplicating rows.
"""
