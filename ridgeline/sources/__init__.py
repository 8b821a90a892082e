"""Readers that turn raw tables into typed rows, with invalid rows set aside and counted."""
