"""Monthly credit features, scorecards and reason codes for a wallet and lending app, on Apache Spark."""

from scoreloom.as_of import AsOf
from scoreloom.sources.catalog import Sources
from scoreloom.sources.store import TableStore

__all__ = ["AsOf", "Sources", "TableStore"]
