"""Distributed operators: similarity joins, components, numbering, fusion, models."""
