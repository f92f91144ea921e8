"""Warehouse load and report plans composed from the operators."""
