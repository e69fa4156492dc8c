"""Jobs for formation resistance dossiers."""
