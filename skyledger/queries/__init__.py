"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries that run a job use a new scratch folder and return the output written there.
"""
