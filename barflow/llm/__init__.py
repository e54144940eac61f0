"""Operators for preparing language-model training text at scale.

Each module holds one operator with a general interface, and a ``*_report``
function that applies it to a whole table. Executors import this package, so
submit it with ``--py-files`` (or install it) on a cluster.
"""
