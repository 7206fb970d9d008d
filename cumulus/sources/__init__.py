"""Schemas, source readers and the partitioned table store."""

from cumulus.sources.store import TableStore
from cumulus.sources.tables import read_source, source_path, stream_source

__all__ = ["TableStore", "read_source", "source_path", "stream_source"]
