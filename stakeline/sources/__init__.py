"""Readers for the registers and writers for tables, intermediate results and exports."""
