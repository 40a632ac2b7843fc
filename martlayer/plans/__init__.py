"""Warehouse jobs, one module per layer."""
