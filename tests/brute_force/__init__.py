"""Brute-force reference implementations of the queries, sharing no code with the library.

`exact` computes each query's expected rows. `laws` checks invariants where the output may vary.
"""
