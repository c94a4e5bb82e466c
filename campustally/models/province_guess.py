"""Province inference for IP addresses that match no rule.

Each address has *signals* (the ``clue`` column): the edge servers that handled it, the visitors
who used it and the network blocks that contain it. Geolocated addresses give each signal's lift
over the prior for each province. For an unmatched address these lifts are averaged within each
kind of signal and multiplied across kinds, as in naive Bayes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.operators.ranking import count_by, grand_total
from campustally.plans.provinces import read_hits, with_province
from campustally.sources.scratch import Materialized, materialize

# Network blocks of 2**10, 2**13 and 2**16 addresses.
_BLOCK_BITS = (10, 13, 16)
# Odds that each kind of signal is informative. Visitors change location, while routing is stable.
_SIGNAL_WEIGHTS = {"collector": 20.0, "block": 3.0, "visitor": 1.0}


def uncovered_address_province_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit count ``n``, most likely ``province`` and ``confidence`` per unmatched address."""
    hits = read_hits(spark, data_dir, optional=("visitor",))
    hit_counts = count_by(hits, "ip_num", "collector", "visitor")
    return infer_provinces(with_province(hit_counts, data_dir))


def infer_provinces(hit_counts: DataFrame) -> DataFrame:
    """Infer null ``province`` values from hit counts ``n`` per ``ip_num``, collector and visitor.

    An address that shares no signal with a geolocated one gets a null province and confidence 0.
    """
    hit_counts = materialize(hit_counts, "address-uses").rows
    addresses = hit_counts.groupBy("ip_num", "province").agg(F.sum("n").alias("n"))
    addresses = materialize(addresses, "addresses").rows
    province_counts = count_by(addresses.filter("province IS NOT NULL"), "province")
    prior = (F.col("n") / grand_total(province_counts)).alias("prior")
    priors = materialize(province_counts.select("province", prior), "priors")

    signals = _extract_signals(hit_counts, addresses)
    shares = _compute_province_shares(signals.filter("province IS NOT NULL"))
    unmatched_signals = signals.filter("province IS NULL").drop("province")
    predictions = _select_most_likely_province(
        unmatched_signals.join(shares.for_join(), ["kind", "clue"]), priors
    )
    unmatched_addresses = addresses.filter("province IS NULL").drop("province")
    return unmatched_addresses.join(predictions, "ip_num", "left").fillna(
        0.0, "confidence"
    )


def _extract_signals(hit_counts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per address and signal, with the signal's ``weight`` within its kind."""

    def build_signal(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("clue"))

    hit_signals = [build_signal(kind, F.col(kind)) for kind in ("collector", "visitor")]
    block_signals = [
        build_signal(
            "block", F.concat_ws("/", F.shiftright("ip_num", bits), F.lit(bits))
        )
        for bits in _BLOCK_BITS
    ]
    hit_rows = (
        hit_counts.select("ip_num", "province", F.inline(F.array(*hit_signals)), "n")
        .filter("clue IS NOT NULL")
        .groupBy("ip_num", "province", "kind", "clue")
        .agg(F.sum("n").alias("weight"))
    )
    block_rows = addresses.select(
        "ip_num", "province", F.inline(F.array(*block_signals)), F.lit(1)
    )
    return hit_rows.union(block_rows)


def _compute_province_shares(geolocated_signals: DataFrame) -> Materialized:
    """Compute each province's ``share`` of the geolocated addresses for each signal."""
    counts = count_by(geolocated_signals, "kind", "clue", "province")
    totals = counts.groupBy("kind", "clue").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, ["kind", "clue"]).withColumn(
        "share", F.expr("n / total")
    )
    return materialize(shares.drop("n", "total"), "pointers")


def _select_most_likely_province(
    evidence: DataFrame, priors: Materialized
) -> DataFrame:
    votes = evidence.groupBy("ip_num", "kind", "province").agg(
        F.sum(F.col("weight") * F.col("share")).alias("vote")
    )
    # No skew risk: each window partition has at most one row per province.
    vote_share = F.expr("vote / sum(vote) OVER (PARTITION BY ip_num, kind)")
    kind_weight = F.create_map(
        *[F.lit(x) for entry in _SIGNAL_WEIGHTS.items() for x in entry]
    )[F.col("kind")]
    lift = 1 + kind_weight * F.col("belief") / F.col("prior")
    odds = (
        votes.withColumn("belief", vote_share)
        .join(priors.for_join(), "province")
        .groupBy("ip_num", "province", "prior")
        .agg((F.col("prior") * F.product(lift)).alias("odds"))
    )
    # Provinces with no supporting signal keep their prior odds.
    total_odds = F.sum("odds") + 1 - F.sum("prior")
    return odds.groupBy("ip_num").agg(
        F.max(F.struct("odds", "province"))["province"].alias("province"),
        (F.max("odds") / total_odds).alias("confidence"),
    )
