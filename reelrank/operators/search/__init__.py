"""Nearest-neighbour search by dot product, for sparse postings and dense factor vectors.

Every search returns ``query_id``, ``match_id`` and ``score``; a top-k search adds ``rank``.
"""
