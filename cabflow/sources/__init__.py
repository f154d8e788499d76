"""Readers for the input tables, raw trip files, lookups, logs, topics, catalogs and databases."""
