"""The many-to-one lookup join."""

from __future__ import annotations

from pyspark.sql import DataFrame

def lookup_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                how: str = "left") -> DataFrame:
    """Attach to every fact the dimension row with the same key (``dim`` must be unique).

    A left join keeps facts without a match with NULL dimension columns; a key that
    many facts share is split across tasks by adaptive skew-join handling.
    """
    return facts.join(dim, facts[fact_key] == dim[dim_key], how)
