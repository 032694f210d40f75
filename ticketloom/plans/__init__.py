"""Warehouse views and reports, defined as functions that take a tracker and return a DataFrame."""
