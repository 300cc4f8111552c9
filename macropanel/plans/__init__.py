"""Composed analyses and pipelines built from the operators."""
