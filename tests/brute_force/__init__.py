"""Brute-force reference implementations, in plain Python, of the jobs that can't be expressed in SQL.

Each is named after its job, takes the directory of input tables, and shares no logic with the library.
"""
