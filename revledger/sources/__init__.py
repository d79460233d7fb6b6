"""Readers: Parquet tables, landing-folder listings, DBF statements and ZIP archives."""
