"""Lineage tracking and staleness checks for derived tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pulsegrid.session import map_concurrently
from pulsegrid.sources.records import RawTableCatalog, StaleTableError
from pulsegrid.sources.schemas import RAW_TABLES
from pulsegrid.sources.store import Store


def build_lineage_stamp(settings: str, input_versions: Mapping[str, str]) -> str:
    """Serialize the settings and exact input versions used to build a table."""
    return json.dumps({"settings": settings, "inputs": dict(input_versions)})


def validate_freshness(
    catalog: RawTableCatalog, store: Store, table_names: Iterable[str]
) -> None:
    """Raise if any direct or transitive input has changed since these tables were built.

    Raw tables stored in another directory cannot be checked.
    """
    raw_tables = [table for table in RAW_TABLES if table in catalog]
    fingerprints = map_concurrently(store.spark, catalog.fingerprint, raw_tables)
    raw_versions = dict(zip(raw_tables, fingerprints, strict=True))
    manifests = {name: store.table(name).manifest() for name in table_names}
    queue = list(manifests)
    while queue:
        name = queue.pop(0)
        for source, version in json.loads(manifests[name]["stamp"])["inputs"].items():
            if source not in RAW_TABLES and source not in manifests:
                manifests[source] = store.table(source).manifest()
                queue.append(source)
            current_version = (
                raw_versions.get(source, version)
                if source in RAW_TABLES
                else manifests[source]["id"]
            )
            if current_version != version:
                raise StaleTableError(
                    f"{source} in {store.location} has changed since {name} was built from it;"
                    " run build_feature_tables again"
                )
