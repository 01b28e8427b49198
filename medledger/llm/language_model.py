"""Scoring texts with a word-pair language model that is spread over the cluster.

The model is a weighted automaton with failure arcs. A state remembers the last
word. It has an arc for every word that followed in training, with the smoothed
log-probability of that pair, and a failure arc to the root, which knows single
words only. Reading a text once from left to right, each token takes the arc of the
current state, or pays for the failure arc and takes the root's. Either way it
leads to the token's own state, or to the root if training never saw the token.

Neither the texts' words nor the model fit one machine. Texts are dealt into
blocks, and the automaton into shards by key range. Each block lists the states and
arcs its texts pass, with its own training counts, for the shards that hold
them, and gets back the totals: the part of the automaton that its texts walk
through. A shard is only sent what it holds, so there are never more messages than
distinct arcs in the blocks, and no word is too frequent: a block lists it once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ..runtime import materialize
from .arrays import BLANKS, mix, runs, text_bytes

#: Most that a state's arcs weigh together; a state seen ``RARE`` times has half of it. The rest is on its failure arc.
ARC_WEIGHT = 0.6
RARE = 5
BLOCK_BYTES = 8 << 20
#: The token that ends a text; its state is also the one in which every text starts.
_END = np.uint64(0x5EED0001)


class _Path:
    """The tokens of a block's texts, and the distinct states and arcs they pass, in key order."""

    def __init__(self, block: pa.Table):
        texts = block.column("text").combine_chunks()
        data, bounds = text_bytes(texts if isinstance(texts, pa.Array) else texts.chunk(0))
        starts, _, words = runs(data, bounds, BLANKS, fold_case=True)
        first = np.searchsorted(starts, bounds)
        self.n_tokens = np.diff(first) + 1
        self.firsts = np.cumsum(self.n_tokens) - self.n_tokens
        tokens = np.insert(words, first[1:], _END)
        self.states, self.state_of = np.unique(tokens, return_inverse=True)
        before = np.concatenate([[_END], tokens[:-1]])
        del words, tokens, starts
        before *= np.uint64(3)
        before += self.states[self.state_of]
        self.arcs, self.arc_of = np.unique(mix(before), return_inverse=True)

    def ends_of_arcs(self) -> tuple[np.ndarray, np.ndarray]:
        """For every arc the state of the token before and that of its own token."""
        source, target = np.empty((2, len(self.arcs)), np.int64)
        target[self.arc_of] = self.state_of
        source[self.arc_of[1:]] = self.state_of[:-1]
        source[self.arc_of[0]] = np.searchsorted(self.states, _END)
        return source, target

    def by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.firsts)


def _list_passed(shards: int):
    edges = np.array([i * 2**64 // shards for i in range(shards)], np.uint64)

    def listed(block: pa.Table) -> pa.Table:
        """For every shard: the states and arcs of its key range that the block passes, with their training counts."""
        path = _Path(block)
        learn = np.repeat(block.column("learn").to_numpy(), path.n_tokens)
        columns, sent = {}, np.zeros(shards, bool)
        for kind, keys, of in (("states", path.states, path.state_of), ("arcs", path.arcs, path.arc_of)):
            counts = np.bincount(of[learn], minlength=len(keys))
            cuts = np.append(np.searchsorted(keys, edges), len(keys))
            sent |= np.diff(cuts) > 0
            for name, values in ((kind, keys), (f"{kind}_n", counts)):
                columns[name] = [values[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
        number = np.full(shards, block.column("block")[0].as_py(), np.int64)
        return pa.table({"shard": np.arange(shards), "block": number, **columns}).filter(pa.array(sent))

    return listed


def _total(asked: pa.Table) -> pa.Table:
    """Total the counts of one shard and give every block those of its keys, in its order."""
    out = {"block": asked.column("block"), "shard": asked.column("shard")}
    for kind in ("states", "arcs"):
        keys = [np.frombuffer(v.as_py(), np.uint64) for v in asked.column(kind)]
        counts = np.concatenate([np.frombuffer(v.as_py(), np.int64) for v in asked.column(f"{kind}_n")])
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(found), np.int64)
        np.add.at(totals, place, counts)
        ends = np.cumsum([len(k) for k in keys])
        out[f"{kind}_n"] = pa.array([totals[place[e - len(k):e]].tobytes() for k, e in zip(keys, ends)])
        if kind == "states":
            out["types"], out["tokens"] = (np.full(len(keys), n) for n in ((totals > 0).sum(), totals.sum()))
    return pa.table(out)


def _walk(tokens: int, types: int):
    """Score a block's texts by the automaton whose root has seen ``tokens`` tokens of ``types`` kinds."""

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        path, totals = _Path(block), totals.sort_by("shard")
        seen, followed = (np.concatenate([np.frombuffer(v.as_py(), np.int64) for v in totals.column(c)])
                          for c in ("states_n", "arcs_n"))
        root = (seen + 0.5) / (tokens + 0.5 * (types + 1))
        own = ARC_WEIGHT * seen / (seen + RARE)
        failure = 1 - own  # all of it where training never saw the word: that state is the root
        # An arc weighs the pair's share and what the root adds to it; without one, failure arc and root arc are passed.
        source, target = path.ends_of_arcs()
        share = followed / np.maximum(seen[source], 1)
        arc = np.log10(own[source] * share + failure[source] * root[target])
        # The state before a token is that of the word before it, so the steps of all texts are taken at once.
        return pa.table({
            "key": block.column("key"), "held_out": pc.invert(block.column("learn")),
            "n_tokens": path.n_tokens, "n_known": path.by_text((seen > 0).astype(np.int64)[path.state_of]),
            "train_tokens": np.full(len(path.firsts), tokens, np.int64),
            "base_score": path.by_text(np.log10(root)[path.state_of]), "score": path.by_text(arc[path.arc_of])})

    return score


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``key``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the rows where ``learn`` is true. Tokens are words
    (runs without ASCII white space, A-Z as a-z) and one end per text. Scores
    are log10 probabilities: ``base_score`` by single words with half a count
    added, ``score`` by the automaton, whose probabilities add up to one in every
    state. Null and empty texts have an end only. Repeated rows count as often
    as they occur. An empty table gives an empty result. Other columns are not read.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = math.ceil((size + 1) / BLOCK_BYTES)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)))
    asked = rows.groupBy("block").applyInArrow(
        _list_passed(math.ceil(blocks / 2)),
        "shard long, block long, states binary, states_n binary, arcs binary, arcs_n binary")
    totals = materialize(asked.groupBy("shard").applyInArrow(
        _total, "block long, shard long, states_n binary, types long, tokens long, arcs_n binary"), "automaton-weights")
    by_shard = totals.groupBy("shard").agg(F.max("tokens").alias("tokens"), F.max("types").alias("types"))
    tokens, types = by_shard.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types")]).first()
    key_type = rows.schema["key"].dataType.simpleString()
    return rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _walk(tokens, types), f"key {key_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                              "base_score double, score double").withColumnRenamed("key", key)
