"""Rule-based URL filtering, with a fallback classifier trained on the URLs that match a rule.

Two character-level Markov models are trained, one on allowed addresses (host and path) and one on
blocked addresses. Witten-Bell smoothing interpolates the n-gram orders, so each position uses the
longest context that the counts support. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.llm.rows import fingerprint, with_joined_columns
from wiresift.relational import checkpoint, enrich
from wiresift.scratch import ScratchTables

ALLOW, BLOCK = "allow", "block"
_VERDICTS = (ALLOW, BLOCK)
# Neither character can occur in a host or a path, so they are safe as start and end markers.
_START, _END = "?", "#"
_UNSEEN_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5


def filter_urls(
    pages: DataFrame, rules: DataFrame, order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``block_probability`` and ``verdict``.

    A row of ``rules(host, path, verdict)`` matches its host and all subdomains if its path is a
    prefix of the path in ``url``. The longest rule takes precedence, and ties resolve to block.
    Rules containing a null or a verdict other than allow or block are ignored.

    ``log_ratio`` is the mean per-character log-likelihood ratio of the block model to the allow
    model over host and path, using ``order`` characters of context. A fifth of the rule-matched
    addresses is held out to calibrate it into a probability. An unmatched URL is blocked if that
    probability exceeds ``threshold``. If either class has no training examples, unmatched URLs are
    allowed. Addresses are deduplicated before training. A null URL, or one without ``://``, has an
    empty host and path.
    """
    address = F.struct(
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    with ScratchTables(pages.sparkSession) as scratch:
        distinct_addresses = scratch.store(
            pages.select(address.alias("key")).select("key.*").distinct()
        )
        addresses = scratch.store(apply_rules(distinct_addresses, rules))
        is_held_out = F.pmod(F.xxhash64("host", "path"), F.lit(_CALIBRATION_FOLDS)) == 0
        labelled = addresses.withColumn("label", F.when(~is_held_out, F.col("ruled")))
        scored = checkpoint(_with_log_ratios(labelled, order, scratch))
    probability = _calibrated_probability(scored).alias("probability")

    def build_output_columns(row: Column) -> dict[str, Column]:
        model_verdict = F.when(row["probability"] > threshold, BLOCK).otherwise(ALLOW)
        return {name: row[name] for name in ("host", "path", "rule", "log_ratio")} | {
            "block_probability": row["probability"],
            "verdict": F.coalesce(row["ruled"], model_verdict),
        }

    results = scored.select("*", F.struct("host", "path").alias("key"), probability)
    return with_joined_columns(pages, address, results, build_output_columns)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a slash, query or fragment."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its verdict, ``ruled``, to distinct ``(host, path)`` rows.

    Matching uses an equi-join on host suffixes, so it scales to blocklists of any size.
    """
    valid_rules = rules.dropna(subset=["host", "path"]).where(
        F.col("verdict").isin(*_VERDICTS)
    )
    valid_rules = valid_rules.select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
        "verdict",
    )
    max_depth = valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    domains = addresses.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    join_condition = (F.col("suffix") == F.col("domain")) & F.startswith(
        "path", "prefix"
    )
    rule_name = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule_name), F.col("verdict").alias("ruled"), rule_name.alias("rule")
    )
    matches = domains.join(valid_rules, join_condition, "left")
    best_matches = matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.ruled")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_log_ratios(
    addresses: DataFrame, order: int, scratch: ScratchTables
) -> DataFrame:
    padded = F.concat(F.lit(_START * order), "host", "path", F.lit(_END))
    ngram_array = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    # Addresses can be very long, so key the n-gram rows by a fingerprint instead.
    keyed = addresses.select("*", *fingerprint(F.concat("host", "path")))
    ngrams = keyed.select("high", "low", "label", F.explode(ngram_array).alias("gram"))
    count_exprs = [
        F.count_if(F.col("label") == verdict).alias(verdict) for verdict in _VERDICTS
    ]
    counts = ngrams.groupBy("gram").agg(*count_exprs)
    scored_ngrams = enrich(
        ngrams, _gram_log_ratios(scratch.store(counts), order), ["gram"]
    )
    means = scored_ngrams.groupBy("high", "low").agg(
        F.avg("log_ratio").alias("log_ratio")
    )
    return keyed.join(means, ["high", "low"])


def _gram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Return the block-to-allow log ratio of each n-gram's last character given its context."""
    suffix_array = F.array(
        *(F.right("gram", F.lit(length)) for length in range(1, order + 2))
    )
    suffixes = counts.select("*", F.posexplode(suffix_array).alias("depth", "suffix"))
    suffixes = suffixes.withColumn("context", F.left("suffix", "depth"))
    suffix_counts = suffixes.groupBy("context", "suffix").agg(
        *(F.sum(v).alias(v) for v in _VERDICTS)
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(v).alias(f"{v}_total") for v in _VERDICTS),
        *(F.count_if(F.col(v) > 0).alias(f"{v}_kinds") for v in _VERDICTS),
    )
    statistics = suffix_counts.join(context_counts, "context").drop("context")
    level = F.struct("depth", *statistics.drop("suffix").columns)
    ngram_levels = (
        suffixes.select("gram", "depth", "suffix")
        .join(statistics, "suffix")
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(level)).alias("levels"))
    )
    ratio = _witten_bell(F.col("levels"), BLOCK) / _witten_bell(F.col("levels"), ALLOW)
    return ngram_levels.select("gram", F.log(ratio).alias("log_ratio"))


def _witten_bell(levels: Column, verdict: str) -> Column:
    """Return the Witten-Bell smoothed probability under the ``verdict`` model.

    Each context weights the lower-order estimate by its number of distinct next characters.
    """

    def interpolate(backoff_prob: Column, level: Column) -> Column:
        total = level[f"{verdict}_total"]
        n_distinct = level[f"{verdict}_kinds"]
        return F.coalesce(
            F.try_divide(
                level[verdict] + n_distinct * backoff_prob, total + n_distinct
            ),
            backoff_prob,
        )

    return F.aggregate(levels, F.lit(_UNSEEN_PROBABILITY), interpolate)


def _calibrated_probability(scored: DataFrame) -> Column:
    """Return the block probability, modelling held-out log ratios as equal-variance Gaussians."""
    held_out_ratio = F.when(F.col("label").isNull(), F.col("log_ratio"))
    class_stats = (
        scored.where("ruled is not null")
        .groupBy("ruled")
        .agg(
            F.count("label").alias("trained"),
            F.count(held_out_ratio).alias("size"),
            F.avg(held_out_ratio).alias("mean"),
            F.var_pop(held_out_ratio).alias("variance"),
        )
    )
    stats_by_verdict = {row.ruled: row for row in class_stats.collect() if row.trained}
    if len(stats_by_verdict) < len(_VERDICTS):
        return F.lit(0.0)
    allowed = stats_by_verdict[ALLOW]
    blocked = stats_by_verdict[BLOCK]
    log_odds = F.col("log_ratio")
    if min(allowed.size, blocked.size) > 1 and blocked.mean > allowed.mean:
        sum_of_squares = (
            allowed.size * allowed.variance + blocked.size * blocked.variance
        )
        slope = (
            (blocked.mean - allowed.mean)
            * (allowed.size + blocked.size)
            / max(sum_of_squares, 1e-9)
        )
        midpoint = (allowed.mean + blocked.mean) / 2
        log_odds = slope * (log_odds - midpoint) + math.log(blocked.size / allowed.size)
    return 1 / (1 + F.exp(-log_odds))
