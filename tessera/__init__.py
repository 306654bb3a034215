"""tessera: a PySpark-native toolkit for keyed time series, warehouse table layout,
geofences, map layers and distributed regression workflows.

Everything is expressed with the DataFrame, SQL, Structured Streaming and MLlib
APIs so the data stays on the cluster; Python only holds parameters and scores.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
