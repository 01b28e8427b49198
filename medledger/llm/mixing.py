"""Mixing sources, languages and topics to target weights.

Iterative proportional fitting rakes the tokens of every combination of labels
until the total of each source, each language and each topic has its target
share. The fitted tokens per real token are the calibrated sampling rates of
the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..runtime import materialize

TOLERANCE = 1e-4
ROUNDS_PER_STAGE = 3
#: Power of a value's present share that makes its target share: below 1, small values are lifted.
FLATTEN = {"source": 0.8, "lang": 0.8, "topic": 1.0}
#: Tokens of a whole mixture at most, relative to those there are.
BUDGET = 1.0
#: How far a mixture's share of any label may be from its target before its budget is lowered.
NEAR_TARGET = 0.005


def text_form(text: str) -> Column:
    """What a text looks like, as a coarse topic: ``table``, ``symbols``, ``numbers``, ``prose`` or ``empty``."""
    length = F.length(text)
    share = lambda characters: F.regexp_count(text, F.lit(characters)) / length
    return (F.when(F.coalesce(length, F.lit(0)) == 0, "empty").when(share("[|]") > 0.02, "table")
            .when(share("[#*$%&<>{}=]") > 0.05, "symbols").when(share("[0-9]") > 0.1, "numbers").otherwise("prose"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], weight: str = "tokens") -> DataFrame:
    """Add ``fitted``: ``weight`` scaled so that every marginal has its target share of 1.

    ``cells`` has one row per combination of labels. ``targets`` maps a label
    column to a table of its values with ``share``. Fitting ends when no marginal is off by
    more than ``TOLERANCE``, or gets no closer because the targets contradict each other.
    """
    total = Window.partitionBy()
    fitted = cells.withColumn("fitted", F.col(weight).cast("double"))
    for i, (label, target) in enumerate(targets.items()):
        target = target.select(F.col(label).alias("value"), (F.col("share") / F.sum("share").over(total)).alias(f"share_{i}"))
        fitted = fitted.join(target, fitted[label] == target["value"]).drop("value")
    fitted = materialize(fitted.where(F.col(weight) > 0), "raked")
    marginals = list(enumerate(targets))
    before = None
    while True:
        for _ in range(ROUNDS_PER_STAGE):
            for i, label in marginals:
                fitted = fitted.withColumn(
                    "fitted", F.col("fitted") * F.col(f"share_{i}") / F.sum("fitted").over(Window.partitionBy(label)))
        fitted = materialize(fitted, "raked")
        # the last marginal fits exactly after every round
        gaps = fitted.select(*(F.abs(F.sum("fitted").over(Window.partitionBy(label)) - F.col(f"share_{i}")).alias(label)
                               for i, label in marginals[:-1]))
        off = max((gap or 0.0 for gap in gaps.agg(*(F.max(c) for c in gaps.columns)).first()), default=0.0)
        if off <= TOLERANCE or before is not None and off > 0.9 * before:
            return fitted.drop(*(f"share_{i}" for i, _ in marginals))
        before = off


def _labels(labels: dict[str, Column]) -> list[Column]:
    return [F.coalesce(value.cast("string"), F.lit("(none)")).alias(name) for name, value in labels.items()]


def default_labels(text: str = "text") -> dict[str, Column]:
    """Source, language and topic of a document; the topic is what its text looks like."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(text)}


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def sampling_rates(docs: DataFrame, text: str = "text", labels: dict[str, Column] | None = None,
                   targets: dict[str, DataFrame] | None = None, flatten: dict[str, float] = FLATTEN,
                   budget: float | None = None, near: float = NEAR_TARGET) -> DataFrame:
    """One row per combination of labels, with the ``rate`` at which to sample its documents.

    ``labels`` names the marginals; see :func:`default_labels`. ``targets`` has
    a table (value, share) for some of them; the values of any other label have
    their present share to the power that ``flatten`` gives for the label.
    No document is taken twice. ``budget`` is the size of the whole mixture, relative to the tokens
    of ``docs``, at most; a combination that has fewer tokens than its part of it is taken whole, which
    lowers no other rate. As that leaves shares off their targets, the budget is lowered until all are within
    ``near``. Labels too rare to matter to any share do not lower it. Without a budget the mixture is the largest one that has all target
    shares exactly, however small the rarest label makes it.
    Null labels are a value of their own, ``(none)``.
    Combinations without words, or with a value that has no target, have no row.
    """
    labels = labels or default_labels(text)
    cells = materialize(docs.select(*_labels(labels), _words(text).alias("n")).groupBy(*labels)
                        .agg(F.sum("n").alias("tokens")), "cells")
    shares = {k: cells.groupBy(k).agg(F.pow(F.sum("tokens"), F.lit(flatten.get(k, 1.0))).alias("share"))
              .where("share > 0") for k in labels}
    fitted = rake(cells, shares | (targets or {})).withColumn("rate", F.col("fitted") / F.col("tokens"))
    if budget is None:
        return fitted.select(*labels, (F.col("rate") / F.max("rate").over(Window.partitionBy())).alias("rate"))
    scale = _largest_scale(fitted, list(labels), budget, near)
    return fitted.select(*labels, F.least(F.col("rate") * scale, F.lit(1.0)).alias("rate"))


def _largest_scale(fitted: DataFrame, labels: list[str], budget: float, near: float) -> float:
    """The tokens that a mixture may have, so that taking no document twice leaves each label near its target share."""
    tokens = fitted.agg(F.sum("tokens")).first()[0]
    if not tokens:
        return 0.0
    scales = [tokens * budget * 0.99 ** i for i in range(400)]
    values = F.array(*(F.struct(F.lit(c).alias("label"), F.col(c).alias("value")) for c in labels))
    rows = fitted.select("fitted", "tokens", F.inline(values)).select("*", F.explode(F.lit(scales)).alias("scale"))
    shares = rows.groupBy("scale", "label", "value").agg(
        F.sum("fitted").alias("target"), F.sum(F.least(F.col("fitted") * F.col("scale"), "tokens")).alias("taken"))
    share = F.col("taken") / F.sum("taken").over(Window.partitionBy("scale", "label"))
    off = shares.select("scale", F.abs(share - F.col("target")).alias("off")).groupBy("scale").agg(F.max("off").alias("off"))
    return off.where(F.col("off") <= near).agg(F.max("scale")).first()[0] or scales[-1]


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``rows`` has a column of that name."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sampled(docs: DataFrame, rates: DataFrame, key: str = "doc_id", text: str = "text",
            labels: dict[str, Column] | None = None, seed: int = 17, into: str = "mixture") -> DataFrame:
    """Add a struct ``into`` with ``rate`` and ``sampled`` to every row of ``docs``, by the ``rates`` of its labels.

    A row is sampled with probability ``rate``, by a hash of key and text, so
    every run takes the same rows, and equal rows together. Labels without a rate are not sampled.
    """
    named = [value.alias(f"mixture_{i}") for i, value in enumerate(_labels(labels or default_labels(text)))]
    known = rates.select(*(F.col(c).alias(f"rate_{i}") for i, c in enumerate(rates.columns[:-1])),
                         F.col("rate").alias("rate_of_labels"))
    draw = F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(1 << 53)) / F.lit(float(1 << 53))
    # Columns of the documents lie in a struct, so that none can clash.
    rows = docs.select(F.struct("*").alias("doc"), draw.alias("draw"), *named)
    met = [F.col(f"mixture_{i}") == F.col(f"rate_{i}") for i in range(len(named))]
    rate = F.coalesce("rate_of_labels", F.lit(0.0))
    return rows.join(known, met, "left").select(
        "doc.*", F.struct(rate.alias("rate"), (F.col("draw") < rate).alias("sampled")).alias(into))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", labels: dict[str, Column] | None = None,
                targets: dict[str, DataFrame] | None = None, flatten: dict[str, float] = FLATTEN,
                budget: float | None = None) -> DataFrame:
    """For every row: ``key``, its labels, ``n_words``, ``rate`` and ``sampled``.

    See :func:`sampling_rates` and :func:`sampled`. Texts without words weigh
    nothing; they are sampled like others of their labels. An empty table gives an empty result.
    """
    labels = labels or default_labels(text)
    rates = sampling_rates(docs, text, labels, targets, flatten, budget)
    into = free_name(docs, "mixture")
    return sampled(docs, rates, key, text, labels, into=into).select(
        key, *_labels(labels), _words(text).alias("n_words"), f"{into}.rate", f"{into}.sampled")
