"""Structured Streaming jobs that keep the clean event table and derived features current."""
