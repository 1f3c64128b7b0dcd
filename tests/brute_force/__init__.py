"""Brute-force reference implementations of jobs that SQL cannot express. They use the standard library, not jobmart."""
