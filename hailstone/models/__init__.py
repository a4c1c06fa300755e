"""Warehouse models as DataFrame transformations: staging, validation, star schema and marts."""
