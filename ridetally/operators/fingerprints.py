"""Table fingerprints that are independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, sha2, xxhash64


def fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum that is equal for groups with the same multiset of rows.

    Each row gets two 64-bit hashes, which are summed to allow map-side partial aggregation. Unlike
    XOR, a sum does not cancel out duplicate rows. Add a position column to `columns` to make it
    order-sensitive. It detects accidental changes but is not cryptographically secure.
    """
    # Spark's hash skips nulls, so add null flags to distinguish (x, null) from (null, x).
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    hashes = (xxhash64(*hash_inputs), xxhash64(*reversed(hash_inputs)))
    hash_sums = [F.sum(row_hash.cast("decimal(28,0)")) for row_hash in hashes]
    return sha2(concat_ws(":", count("*"), *hash_sums), 256)
