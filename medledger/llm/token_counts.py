"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from .arrays import slices
from .encoder import encoder


def token_count(text: str | Column, tokenizer: str) -> Column:
    """The number of tokens that the tokenizer file at path ``tokenizer`` makes of ``text``.

    No begin, end or other special tokens are added. Null and empty texts
    have none. Texts reach the tokenizer in batches of about equal bytes, and
    a long text in pieces cut at places that no token spans, so the counts are
    those of the whole text. The path must exist on every worker.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate(
            [encoder(tokenizer).count(part) for part in slices(texts)]), pa.int64())

    return count(text)
