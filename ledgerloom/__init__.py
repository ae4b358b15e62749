"""ledgerloom: Spark jobs for multi-company bookkeeping data.

Nested report files and pulled entity records become validated, flat tables; on top of
them sit incremental merges, dimension snapshots, proportional cattle-cost allocation,
contract mappings and reconciliations. Every operator is a plain DataFrame function.
"""

__version__ = "0.1.0"
