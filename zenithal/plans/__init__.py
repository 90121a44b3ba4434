"""Astronomy domain logic, implemented as DataFrame transformations.

Transformations that need to measure or reuse an intermediate result run Spark jobs eagerly and
stage that result in the shared folder; see `zenithal.workspace`.
"""
