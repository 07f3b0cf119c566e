"""URL filter: host rules first, then character language models of accepted and rejected URLs.

Everything is a DataFrame function. The models are variable-order Markov chains: the probability of a
character given the ones before it, smoothed towards the shorter context.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdmatch.sources.scratch import stored

ORDER, SMOOTHING = 5, 4.0
PIECE = 256
FREQUENT = 100_000  # grams that are sent to every task; the others are joined by a shuffle
_START, _END = "\u0002", "\u0003"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; empty where it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and start of path, like ``org/es/``) for a host or any domain above it."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """Every character with up to ``ORDER - 1`` characters before it: ``gram``, once for each length.

    URLs are first cut into pieces, so that the work grows with their length and no row repeats a long one.
    """
    padded = F.concat(F.lit(_START * (ORDER - 1)), F.col("url"), F.lit(_END))
    start = F.explode(F.sequence(F.lit(1), F.length("url") + 1, F.lit(PIECE))).alias("_start")
    pieces = (urls.select(*keep, padded.alias("_padded"), start)
              .select(*keep, F.substring("_padded", F.col("_start"), F.lit(PIECE + ORDER - 1)).alias("_piece")))
    at = F.explode(F.sequence(F.lit(1), F.length("_piece") - ORDER + 1)).alias("_at")
    return (pieces.select(*keep, "_piece", at)
            .select(*keep, F.substring("_piece", F.col("_at"), F.lit(ORDER)).alias("_longest"))
            .select(*keep, F.explode(F.array(*[F.substring("_longest", 1 + ORDER - n, n) for n in range(1, ORDER + 1)]))
                    .alias("gram")))


def fit_models(labelled: DataFrame) -> DataFrame:
    """``gram, times, gain``: how often each known gram occurs, and what it adds to the log-likelihood difference beyond the next shorter one.

    ``labelled`` has ``url`` and ``accepted``. A sum over all grams of a URL gives, for each character, the
    difference under the longest known context.
    """
    yes, no = (F.sum((F.col("accepted") == flag).cast("long")) for flag in (True, False))
    counts = stored(_grams(labelled, "accepted").groupBy("gram").agg(yes.alias("yes"), no.alias("no")))
    contexts = counts.groupBy(F.expr("left(gram, length(gram) - 1)").alias("context")).agg(
        F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    joined = (counts.withColumn("context", F.expr("left(gram, length(gram) - 1)")).join(contexts, "context")
              .withColumn("shorter", F.expr("substring(gram, 2)")))
    shorter = joined.where("length(gram) = 1").select(
        "gram", (F.col("yes") + F.col("no")).alias("times"), *[((F.col(c) + 1) / (F.col(f"all_{c}") + 256)).alias(f"p_{c}") for c in ("yes", "no")],
        F.lit(0.0).alias("_known"))
    gains = None
    for n in range(1, ORDER + 1):
        if n > 1:
            below = shorter.select(F.col("gram").alias("shorter"), F.col("p_yes").alias("q_yes"), F.col("p_no").alias("q_no"))
            shorter = joined.where(F.length("gram") == n).join(below, "shorter").select(
                "gram", (F.col("yes") + F.col("no")).alias("times"), *[((F.col(c) + SMOOTHING * F.col(f"q_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}")
                          for c in ("yes", "no")], F.log(F.col("q_yes") / F.col("q_no")).alias("_known"))
        step = shorter.select("gram", "times", (F.log(F.col("p_yes") / F.col("p_no")) - F.col("_known")).alias("gain"))
        gains = step if gains is None else gains.union(step)
    return gains


def url_scores(urls: DataFrame, models: DataFrame) -> DataFrame:
    """``key`` (MD5 of the URL) and log-likelihood difference per character of each distinct ``url``."""
    keyed = urls.select("url", F.md5("url").alias("key"), F.length("url").alias("n"))
    frequent = stored(models.orderBy(F.desc("times"), "gram").limit(FREQUENT).select("gram", "gain"))
    rare = stored(models.select("gram", F.col("gain").alias("rare")).join(frequent, "gram", "left_anti"))
    met = _grams(keyed, "key", "n").join(F.broadcast(frequent), "gram", "left")
    sums = met.groupBy("key", "n").agg(F.sum("gain").alias("sum"))
    if not rare.isEmpty():
        more = met.where("gain IS NULL").join(rare, "gram").groupBy("key", "n").agg(F.sum("rare").alias("sum"))
        sums = sums.unionByName(more).groupBy("key", "n").agg(F.sum("sum").alias("sum"))
    return sums.select("key", (F.coalesce("sum", F.lit(0.0)) / (F.col("n") + 1)).alias("score"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, score``, which replace columns so named.

    ``rules`` map host and start of path to ``allow`` or ``block``; the longest that fits decides. Other URLs are
    blocked if they look more like blocked than like allowed ones: their score, the difference of the models'
    log-likelihoods per character, is below the point between both groups' means, weighted by their spread, on
    labelled URLs held out from fitting. All other labelled URLs are fitted, whole. Null URLs are blocked. Without URLs
    of both kinds the rest is allowed.
    """
    host, path = host_and_path(F.col(url))
    decided = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    ruled = (pages.withColumns({"host": host, "path": path}).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
             .withColumn("_ruled", F.element_at(decided, F.col("rule"))).withColumn("_url", F.col(url)))
    labelled = stored(ruled.where("rule IS NOT NULL")
                      .select(F.col("_url").alias("url"), (F.col("_ruled") == "allow").alias("accepted")).distinct())
    held_out = F.pmod(F.xxhash64("url", F.lit(1)), F.lit(4)) == 0
    models = stored(fit_models(labelled.where(~held_out)))
    tested = url_scores(labelled.where(held_out), models).join(
        labelled.select(F.md5("url").alias("key"), "accepted"), "key").groupBy("accepted").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()
    by_kind = {r["accepted"]: (r["mean"], r["spread"] + 1e-9) for r in tested}
    limit = float("-inf")
    if len(by_kind) == 2:
        (good, wide), (bad, narrow) = by_kind[True], by_kind[False]
        limit = (good * narrow + bad * wide) / (wide + narrow)
    others = url_scores(ruled.where("rule IS NULL AND _url IS NOT NULL").select(F.col("_url").alias("url")).distinct(), models)
    wanted = F.when(F.col("rule").isNull(), F.md5("_url"))
    return (ruled.drop("score", "verdict").join(others.withColumnRenamed("key", "_scored"), wanted == F.col("_scored"), "left")
            .withColumn("verdict", F.coalesce("_ruled", F.when(F.col("score") >= limit, "allow").otherwise("block")))
            .drop("_ruled", "_url", "_scored"))
