"""Readers for tracker data and writers for tables and exports."""
