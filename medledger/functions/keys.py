"""Key expressions."""

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def unified_id(source, local_id) -> Column:
    """Cross-hospital patient key ``source_localid``; null when either part is null.

    ``concat`` keeps a null ID null, where ``concat_ws`` would drop it.
    """
    return F.concat(_col(source), F.lit("_"), _col(local_id).cast("string"))


def stable_uuid(*cols) -> Column:
    """UUID-shaped key (8-4-4-4-12 lower-case hex) that depends only on the given columns.

    Each part is length-prefixed before hashing, so different tuples never
    share an input string; the first 128 bits of SHA-256 make collisions
    practically impossible. The same tuple gets the same key on every run and
    under any partitioning.
    """
    parts = []
    for c in cols:
        s = _col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("-")))
    h = F.sha2(F.concat_ws("|", *parts), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
