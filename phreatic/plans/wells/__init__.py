"""Jobs for monitoring wells: constructions, events, and audits of both."""
