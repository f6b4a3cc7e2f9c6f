"""tracklake: issue-tracker analytics on Spark.

Landed REST responses of an issue tracker (search pages, per-issue child
collections, catalogues) are normalised into relational tables, kept current
with idempotent upsert / insert-if-absent / replace-per-issue rules, and served
to safety, data-quality and pipeline-health queries. Everything is expressed
with the DataFrame API so that Catalyst plans it and the work spreads over a
cluster.
"""

from tracklake.session import configure, scratch_root

__all__ = ["configure", "scratch_root"]
