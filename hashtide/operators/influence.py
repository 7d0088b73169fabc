"""How much accounts matter by who mentions them.

A score is shared out among the accounts that someone mentions, so a mention by an influential
account weighs more (Page et al., 1999). Accounts that mention nobody share theirs with all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtide.session import materialize

NAME = "[A-Za-z0-9_]+"
MENTION = f"(?<![A-Za-z0-9_])@({NAME})"
DAMPING = 0.85
# Largest error of a score as a part of it.
ERROR = 5e-4
# Steps of a chain between two looks at what is left; an even number.
STEPS = 6


def mentioned_names(text: Column) -> Column:
    """Array of the names that a text mentions, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(MENTION), F.lit(1)), F.lower)


def _follow(step: DataFrame, edges: DataFrame) -> DataFrame:
    """Pass on what arrived with the last mention of each chain. Chains only get longer where shorter
    ones arrive, so every account that is reached has a row."""
    arriving = step.where("term > 0").join(edges, "account").groupBy("mentioned").agg(F.sum(F.col("term") * F.col("part")).alias("next"))
    following = F.coalesce("next", F.lit(0.0))
    return step.join(arriving, step["account"] == arriving["mentioned"], "left").select(
        "account", "start", "before", following.alias("term"), (F.col("total") + following).alias("total")
    )


def influence(mentions: DataFrame, accounts: DataFrame, damping: float = DAMPING, error: float = ERROR) -> DataFrame:
    """``account, mentioned_by, score`` from distinct ``account, mentioned`` pairs of different names.

    A score is in proportion to the sum over all chains of mentions that end at the account, each
    step of a chain passing on ``damping`` over the number of accounts mentioned. So chains are
    followed a few steps at a time, and an account leaves the work when no more chains reach it.
    The least and the largest part that is left after these steps, over all accounts, bound what
    longer chains can add. The search ends when the bounds are close for every account. Scores add
    up to 1.
    """
    passed = mentions.groupBy("account").agg(F.count("*").alias("out"))
    edges = materialize(mentions.join(passed, "account").select("account", "mentioned", (F.lit(damping) / F.col("out")).alias("part")))
    step = accounts.select("account", F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    settled = []
    while True:
        step = step.where("term > 0").select("account", F.col("term").alias("start"), F.col("total").alias("before"), "term", "total")
        for _ in range(STEPS // 2):
            step = materialize(_follow(_follow(step, edges), edges))
        settled.append(step.where("term = 0").select("account", "total"))
        left, gained = F.col("term") / F.col("start"), F.col("total") - F.col("before")
        bounds = step.agg(F.min(left).alias("least"), F.max(left).alias("most"), F.max(gained / F.col("total")).alias("gained")).first()
        if not bounds.most:
            break
        if bounds.most < 1:
            low, high = (part / (1 - part) for part in (bounds.least, bounds.most))
            if bounds.gained * (high - low) <= error:
                settled.append(step.where("term > 0").select("account", (F.col("total") + gained * (low + high) / 2).alias("total")))
                break
    totals = reduce(DataFrame.union, settled)
    everything = totals.agg(F.sum("total").alias("everything"))
    by = mentions.groupBy("mentioned").agg(F.count("*").alias("mentioned_by"))
    return (
        totals.join(F.broadcast(everything)).join(by, totals["account"] == by["mentioned"], "left")
        .select("account", F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"), (F.col("total") / F.col("everything")).alias("score"))
    )
