"""Size-limited stratified sampling for training classifiers."""

from collections.abc import Hashable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

_HASH_RANGE = 1 << 53


def sample_by_label(
    df: DataFrame, max_rows: int
) -> tuple[DataFrame, dict[Hashable, int]]:
    """Return a sample of at most ``max_rows`` distinct rows, balanced by ``label``, and each label's full count.

    Rows are sampled by a hash of their values, so the sample is deterministic across retries and partitionings.
    Rows with a null label are excluded.
    """
    df = df.filter(col("label").isNotNull())
    counts = dict(df.groupBy("label").count().take(max_rows + 1))
    if len(counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    if not counts:
        return df, counts
    fractions = {
        label: max_rows / len(counts) / count for label, count in counts.items()
    }
    fraction = create_map(*map(lit, chain.from_iterable(fractions.items())))[
        col("label")
    ]
    sample_key = pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE / fraction
    return (
        df.filter(sample_key < 1).distinct().orderBy(sample_key).limit(max_rows),
        counts,
    )
