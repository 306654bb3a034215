"""Column-level building blocks: keyed random draws, UTC calendar helpers, month
names and the local-frame geofence tests. All are built-in Spark expressions, so
they run inside whole-stage code generation."""

from tessera.functions.keyed import keyed_uniform, random_int
from tessera.functions.calendar import utc_date, utc_text, month_number

__all__ = [
    "keyed_uniform", "random_int", "utc_date", "utc_text", "month_number",
    
]
