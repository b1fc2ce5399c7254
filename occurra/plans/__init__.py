"""End-to-end dataflows and the named jobs that run them over a folder of tables."""
