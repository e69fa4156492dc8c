"""Schema definitions for the input tables and the documents that the registry accepts."""
