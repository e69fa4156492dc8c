"""Jobs for the delivery log: maintenance, reporting and validation."""
