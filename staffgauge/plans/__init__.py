"""Staffing business logic, implemented as DataFrame transformations."""
