"""Mixing of sources to temperature-scaled weights.

A source with share p of all tokens gets the weight p^a, normalised.  The
exponent a lies between 0 (all sources alike) and 1 (as they are) and is found by
bisection.  The weights are then realised under a token budget: each source is
read in as many whole passes as its weight asks for, and one last partial pass.
A pass is a permutation of the source's blocks, so a source of any size is cut at
a block, and only the documents of that one block are ordered among themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.storage import checkpoint_frame

#: Tokens that a block of a source holds about.
BLOCK_TOKENS = 500_000
#: Rows of the schedule that are sent to all tasks; a longer one is joined.
BROADCAST_ROWS = 200_000
#: Each job of the bisection tries 2^4 - 1 exponents, which settles four halvings.
_TRIED, _JOBS = 15, 4


def word_count(text):
    """Words between white space; at least 1, so that every document has a share."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)),
                      F.lit(1)).cast("bigint")


def _bisect(sources: DataFrame, measure, reached: Callable[[float], bool]) -> tuple[float, float]:
    """The neighbouring exponents between which ``reached`` turns true."""
    low, high = 0.0, 1.0
    for _ in range(_JOBS):
        step = (high - low) / (_TRIED + 1)
        tried = [low + step * i for i in range(1, _TRIED + 1)]
        values = sources.agg(*[measure(a).alias(f"m{i}") for i, a in enumerate(tried)]).first()
        first = next((i for i, v in enumerate(values) if reached(v)), _TRIED)
        low, high = ([low, *tried][first], [*tried, high][first])
    return low, high


def _entropy(a: float):
    power = F.pow("share", F.lit(a))
    return F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)


def _repeats(a: float):
    passes = F.pow("share", F.lit(a - 1))
    return F.max(passes) / F.min(passes)


def mixing_exponent(sources: DataFrame, max_repeats: float | None = None,
                    entropy: float | None = None) -> float:
    """The exponent for ``sources`` (column ``share``).

    With ``max_repeats``: the flattest weights under which no source is repeated
    more than so many times as often as another.  With ``entropy`` (nats): the
    weights closest to the sources' own shares that are at least so even, or the
    most even ones if none are.
    """
    natural, even = sources.agg(_entropy(1.0), _repeats(0.0)).first()
    if natural is None:
        return 1.0
    if max_repeats is not None:
        return 0.0 if even <= max_repeats else _bisect(
            sources, _repeats, lambda repeats: repeats <= max_repeats)[1]
    return 1.0 if natural >= entropy else _bisect(sources, _entropy, lambda h: h < entropy)[0]


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None,
                budget_tokens: int | None = None, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Repeats or cuts the documents of each source to temperature-scaled weights.

    Returns the columns of ``docs``, one row per use of a document, with
    ``mix_pass`` (the pass over its source, from 0) and ``mix_position`` (0 to 1:
    reading in this order keeps the weights throughout).  Without
    ``budget_tokens`` the budget is the least under which every document is used
    at least once, so nothing is lost; with it, each source stops within one
    document of its share.  ``max_repeats`` and ``entropy`` are explained at
    ``mixing_exponent``; give one of them.

    Tokens are words between white space; a text without words, or null, counts
    as one token.  Rows without a source form one source.  Equal rows are used
    together.  Columns of ``docs`` named like the two added ones are replaced.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    slim = checkpoint_frame(docs.select(F.col(source_col).alias("source"), key.alias("doc_key"),
                                        word_count(F.col(text_col)).alias("tokens")))
    sources = slim.groupBy("source").agg(F.sum("tokens").alias("of_source"))
    everything = sources.agg(F.sum("of_source")).first()[0] or 1
    sources = checkpoint_frame(sources.withColumn("share", F.col("of_source") / everything))
    a = mixing_exponent(sources, max_repeats, entropy)
    scale = F.pow("share", F.lit(a - 1))
    least, norm = sources.agg(F.min(scale), F.sum(F.pow("share", F.lit(a)))).first()
    if budget_tokens is None:
        passes = scale / F.lit(least or 1.0)
    else:
        passes = scale * F.lit(budget_tokens / everything / (norm or 1.0))
    plan = sources.select(F.col("source").alias("of"), "of_source", passes.alias("passes"),
                          F.ceil(F.col("of_source") / BLOCK_TOKENS).alias("blocks"))

    block = F.pmod(F.xxhash64("doc_key"), F.col("blocks"))
    placed = (slim.join(F.broadcast(plan) if plan.count() <= BROADCAST_ROWS else plan,
                        F.col("source").eqNullSafe(F.col("of")))
              .withColumn("block", block))
    per_block = placed.groupBy("source", "block", "of_source", "passes", "blocks").agg(
        F.sum("tokens").alias("of_block"))
    last = F.greatest(F.ceil(F.round("passes", 9)) - 1, F.lit(0))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass"), "block")
    left = (F.col("passes") - F.col("pass")) * F.col("of_source") - F.col("before")
    schedule = (per_block.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
                .withColumn("before", F.sum("of_block").over(order) - F.col("of_block"))
                .withColumn("left", left).where(F.round("left", 3) > 0)
                .withColumn("position", (F.col("pass") + F.col("before") / F.col("of_source"))
                            / F.col("passes")))
    schedule = checkpoint_frame(schedule)
    cut = schedule.where(F.round("left", 3) < F.col("of_block"))
    within = Window.partitionBy("source", "pass", "block").orderBy("doc_key")
    ends = (cut.select(F.struct("source", "block", "pass", "left").alias("cut"))
            .join(placed, F.col("source").eqNullSafe(F.col("cut.source"))
                  & (F.col("block") == F.col("cut.block")))
            .select("source", "block", "cut.pass", "cut.left", "doc_key", "tokens")
            .withColumn("before", F.sum("tokens").over(within) - F.col("tokens"))
            .where(F.col("before") < F.col("left"))
            .groupBy("source", "block", "pass").agg(F.max("doc_key").alias("last_key")))
    ends = ends.select(F.struct("source", "block", "pass").alias("end"), "last_key")
    same = (F.col("source").eqNullSafe(F.col("end.source")) & (F.col("block") == F.col("end.block"))
            & (F.col("pass") == F.col("end.pass")))
    uses = checkpoint_frame(
        schedule.join(ends, same, "left").groupBy("source", "blocks", "block")
        .agg(F.collect_list(F.struct(F.col("pass").cast("int").alias("mix_pass"),
                                     F.col("position").alias("mix_position"), "last_key"))
             .alias("uses")))
    uses = uses.select(F.struct("source", "blocks", "block", "uses").alias("_mix"))
    if uses.count() <= BROADCAST_ROWS:
        uses = F.broadcast(uses)
    matches = (F.col(source_col).eqNullSafe(F.col("_mix.source"))
               & (F.pmod(F.xxhash64(key), F.col("_mix.blocks")) == F.col("_mix.block")))
    taken = F.filter("_mix.uses", lambda u: u["last_key"].isNull() | (key <= u["last_key"]))
    kept = [c for c in docs.columns if c.lower() not in ("mix_pass", "mix_position")]
    return (docs.join(uses, matches).select(*kept, F.inline(taken))
            .drop("last_key"))

