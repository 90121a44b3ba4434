"""Batch job entry points that read inputs, quarantine invalid rows and write results."""
