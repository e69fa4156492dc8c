"""Jobs for water samples."""
