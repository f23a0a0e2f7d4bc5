"""Restartable batch jobs that maintain the bronze, silver and gold tables."""
