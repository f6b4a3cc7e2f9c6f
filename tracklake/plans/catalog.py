"""Field catalogue: resolving display names to field ids.

Field ids of named custom fields (Sprint, Team, Rank, purchasing fields, ...)
differ per site, so they are looked up by display name in the newest usable
field catalogue.  The catalogue describes the site's configuration, not the
data: its size is bounded by the number of fields an administrator defined,
so it is read once to the driver and the ids enter plans as literals, which
Catalyst folds into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sources.scans import records, scan_field_rows


def newest_fields_response(catalog_pages: DataFrame) -> DataFrame:
    """Field rows of the newest usable fields response by fetched_at (ties: higher extract_id)."""
    fields = catalog_pages.filter(F.col("resource") == "fields")
    newest = fields.select("extract_id", "fetched_at").orderBy(
        F.desc("fetched_at"), F.desc("extract_id")
    ).limit(1)
    chosen = fields.join(newest, ["extract_id", "fetched_at"], "left_semi")
    return scan_field_rows(records(chosen))


@dataclass(frozen=True)
class FieldCatalog:
    """Ordered ``(field_id, field_name, field_type)`` triples of one catalogue."""

    fields: tuple[tuple[str, str, str], ...]

    @classmethod
    def from_frame(cls, rows: DataFrame) -> "FieldCatalog":
        picked = rows.select("ordinal", "field_id", "field_name", "field_type")
        got = picked.orderBy("ordinal").collect()
        return cls(tuple((r.field_id, r.field_name, r.field_type) for r in got))

    def ids(self, name: str) -> list[str]:
        """Every id whose display name is exactly ``name``, in catalogue order."""
        return [fid for fid, fname, _ in self.fields if fname == name and fid is not None]

    def first_id(self, name: str) -> str | None:
        """The first id with exactly this name, or None."""
        found = self.ids(name)
        return found[0] if found else None
