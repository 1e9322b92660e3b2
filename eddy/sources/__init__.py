"""Readers that turn raw inputs (tables, JSON text, CSV lines, word lists) into typed DataFrames."""
