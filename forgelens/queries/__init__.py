"""Every job and report as a function of a session and a data folder.

A query reads the tables of the folder, never changes them, and returns its result. One that
maintains tables does so in a new store in the shared scratch folder, which starts from the folder's
tables without copying them. ``sql/`` states the same results for DuckDB; the tests compare both.
"""
