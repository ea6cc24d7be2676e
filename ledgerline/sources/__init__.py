"""Topic sources, landed tables and JSON publishing."""
