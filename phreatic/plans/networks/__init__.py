"""Jobs for monitoring networks."""
