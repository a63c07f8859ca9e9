"""Split a table of deliveries into periods by arrival time."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_SAMPLE_ROWS = 1000


def arrival_periods(
    deliveries: DataFrame, id_column: str, num_periods: int
) -> list[str]:
    """Build SQL predicates for ``num_periods`` consecutive periods; each row matches exactly one.

    Boundaries are quantiles of a bounded sample ordered by ``received_at`` and ``id_column``, which
    must not be null. Periods therefore have similar row counts, even if one row arrived months
    late or all rows share a timestamp.
    """
    keys = deliveries.select("received_at", id_column)
    sample = sorted(
        set(keys.orderBy(xxhash64(id_column)).limit(_SAMPLE_ROWS).collect())
    )

    def build_lower_bound_sql(period: int) -> str:
        if period == 0 or period == num_periods or not sample:
            return str(period == 0)
        received_at, first_id = sample[period * len(sample) // num_periods]
        start_ts = f"TIMESTAMP_NTZ '{received_at}'"
        return f"(received_at > {start_ts} OR received_at = {start_ts} AND {id_column} >= {first_id})"

    return [
        f"{start} AND NOT {end}"
        for start, end in pairwise(map(build_lower_bound_sql, range(num_periods + 1)))
    ]
