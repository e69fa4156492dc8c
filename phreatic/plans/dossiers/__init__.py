"""Dossier jobs: open dossiers, merge duplicates, and backfill dossier ids on locations."""
