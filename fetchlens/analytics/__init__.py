"""Analyses that supplement the dashboard, each implemented as a DataFrame transformation."""
