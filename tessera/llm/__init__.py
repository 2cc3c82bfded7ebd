"""Preparation of training corpora: sharding, deduplication, scanning, mixing and packing.

Every operator takes a DataFrame plus parameters and returns a DataFrame, and keeps its
intermediate tables in the shared folder of the session. `queries` applies the operators
with production parameters to the tables of a folder.
"""
