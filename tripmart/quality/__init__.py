"""Data quality: standard checks, user-defined checks, and audits of files, trips and vendors."""
