"""Deterministic pseudo-random values derived from row ids."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

from loanloom.functions.values import named


def hash_uniform(salt: str, seed: int, *id_cols: str) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of MD5('salt:seed:id').

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    Different salts produce independent values.
    """
    ids = [named(name).cast("string") for name in id_cols]
    digest = md5(concat_ws(":", lit(f"{salt}:{seed}"), *ids))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
