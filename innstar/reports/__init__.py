"""Analytical reports on the warehouse beyond the standard data marts."""
