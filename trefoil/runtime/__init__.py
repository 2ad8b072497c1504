"""Skew handling and fault tolerance helpers: staging, salted joins and sliced windows."""
