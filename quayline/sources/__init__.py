"""Readers: lake tables, landing files, relational tables and paged APIs."""
