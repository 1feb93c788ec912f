"""Queries and jobs over a data folder, and the reference SQL that states what they return."""
