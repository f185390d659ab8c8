"""Record linkage that suggests a tender for commitments with an unmatched tender number.

Linked commitments are used to estimate the daily commitment rate per tender and supplier, given the supplier's
role and the lag in days since the tender. Each of the unit's tenders is a candidate, weighted by that rate. The rate
is constant within a role and lag bucket, so candidates are counted per role and bucket instead of being enumerated.
All candidates are considered, regardless of their number or age, even when a date is missing.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.layouts import BID_WON
from spendlake.model import BID_KEY, COMMITMENT, TENDER
from spendlake.operators.joins import lookup
from spendlake.operators.ranges import count_in_ranges
from spendlake.operators.sets import union_by_name
from spendlake.runtime import materialize

# The bound exceeds any real date difference. The sentinel is larger still, so missing dates get their own lag bucket.
UNBOUNDED_DAYS = 10**7
MISSING_DATE_SENTINEL = 10**8
# Lag bucket boundaries, in days from tender to commitment.
LAG_EDGES = (
    -UNBOUNDED_DAYS,
    -365,
    -30,
    0,
    30,
    90,
    180,
    365,
    1100,
    UNBOUNDED_DAYS,
    3 * MISSING_DATE_SENTINEL,
)
# Assumed width, in days, of an open-ended bucket.
OPEN_BAND_DAYS = 1100
# Pseudo-count added to every role and bucket, so that no rate is zero.
PRIOR_EVENTS = 0.5
NO_BID = "no_bid"

_CANDIDATE_KEY = ["cod_ug", "bidder", "role"]


def fit_link_rates(
    commitments: DataFrame, tenders: DataFrame, bids: DataFrame
) -> DataFrame:
    """Estimate a ``rate`` for each ``role`` and lag bucket (``min_lag`` to ``max_lag`` days)."""
    linked = lookup(
        commitments, tenders.select(*TENDER.key, "data_licitacao"), TENDER.key, "inner"
    )
    linked = lookup(linked, bids.select(*BID_KEY, _bidder_role()), BID_KEY).fillna(
        NO_BID, ["role"]
    )
    lag = _negated_tender_day() - _negated_commitment_day()
    buckets = list(pairwise(LAG_EDGES))
    bucket_counts = F.array(
        *[F.count_if(lag.between(low, high - 1)) for low, high in buckets]
    )
    events = linked.groupBy("role").agg(bucket_counts.alias("events"))

    # Any payee of a unit could be paid under any of its tenders without having bid.
    payee_counts = commitments.groupBy("cod_ug").agg(
        F.count_distinct("doc_fornecedor").alias("chances")
    )
    no_bid_exposure = lookup(
        tenders.select("cod_ug", F.lit(NO_BID).alias("role")), payee_counts, ["cod_ug"]
    )
    exposure = union_by_name(
        [bids.select(_bidder_role(), F.lit(1).alias("chances")), no_bid_exposure]
    )
    exposure_by_role = exposure.groupBy("role").agg(F.sum("chances").alias("chances"))

    counts = [
        F.coalesce(F.get("events", bucket), F.lit(0)) + PRIOR_EVENTS
        for bucket in range(len(buckets))
    ]
    widths = [min(high - low, OPEN_BAND_DAYS) for low, high in buckets[:-1]]
    # The lag is unknown when a date is missing, so that bucket uses the role's average rate.
    daily_rates = [
        *(count / width for count, width in zip(counts, widths)),
        sum(counts) / sum(widths),
    ]
    exposure = F.greatest("chances", F.lit(1))
    rates = [
        F.struct(
            F.lit(low).alias("min_lag"),
            F.lit(high - 1).alias("max_lag"),
            (rate / exposure).alias("rate"),
        )
        for (low, high), rate in zip(buckets, daily_rates)
    ]
    return exposure_by_role.join(events, "role", "left").select(
        "role", F.inline(F.array(*rates))
    )


def suggest_tenders(
    unlinked: DataFrame, tenders: DataFrame, bids: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the ``suggested_licitacao``, the payee's ``role`` and a ``confidence`` for each unlinked commitment.

    Ties go to the latest tender. The confidence is the tender's share of the total candidate weight,
    so it assumes that one candidate is the true match. All three columns are null if there is no candidate.
    """
    projected = unlinked.select(
        *COMMITMENT.key, "num_licitacao", "doc_fornecedor", "data_empenho"
    )
    unlinked = materialize(projected, "unlinked")
    candidates = materialize(_build_candidates(tenders, bids), "candidates")
    best_matches = (
        count_in_ranges(
            _build_date_ranges(unlinked, candidates, rates), candidates, _CANDIDATE_KEY
        )
        .filter(F.col("n_points") > 0)
        .groupBy(*[f"id.{name}" for name in COMMITMENT.key])
        .agg(
            F.max(
                F.struct("id.rate", "role", "bidder", F.col("first_at").alias("at"))
            ).alias("cell"),
            F.round(
                F.max("id.rate") / F.sum(F.col("id.rate") * F.col("n_points")), 6
            ).alias("confidence"),
        )
        .select("*", "cell.*")
    )
    tender_numbers = candidates.groupBy(*_CANDIDATE_KEY, "at").agg(
        F.max("num_licitacao").alias("suggested_licitacao")
    )
    return unlinked.join(
        lookup(best_matches, tender_numbers, [*_CANDIDATE_KEY, "at"]),
        list(COMMITMENT.key),
        "left",
    ).select(
        *COMMITMENT.key, "num_licitacao", "suggested_licitacao", "role", "confidence"
    )


def _build_candidates(tenders: DataFrame, bids: DataFrame) -> DataFrame:
    """Return one row per tender and bidder, plus one per tender with a null ``bidder`` for non-bidders."""
    tender_days = tenders.select(*TENDER.key, _negated_tender_day().alias("at"))
    bidders = bids.select(
        *TENDER.key, F.col("doc_fornecedor").alias("bidder"), _bidder_role()
    )
    return union_by_name(
        [
            lookup(bidders, tender_days, TENDER.key, "inner"),
            tender_days.withColumn("role", F.lit(NO_BID)),
        ]
    )


def _build_date_ranges(
    unlinked: DataFrame, candidates: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return one tender date range per commitment, payee role within the unit, and lag bucket."""
    day = _negated_commitment_day()
    roles = candidates.groupBy("cod_ug", "bidder").agg(
        F.collect_set("role").alias("roles")
    )
    bidder_or_null = F.explode(F.array_distinct(F.array("doc_fornecedor", F.lit(None))))
    payees = unlinked.withColumn("bidder", bidder_or_null)
    return (
        lookup(payees, roles, ["cod_ug", "bidder"], "inner")
        .withColumn("role", F.explode("roles"))
        # The rates table is small enough to broadcast: one row per role and bucket.
        .join(F.broadcast(rates), "role")
        .select(
            F.struct(*COMMITMENT.key, "min_lag", "rate").alias("id"),
            *_CANDIDATE_KEY,
            (day + F.col("min_lag")).alias("low"),
            (day + F.col("max_lag")).alias("high"),
        )
    )


def _bidder_role() -> Column:
    return (
        F.when(F.col("situacao_proposta") == BID_WON, "winner")
        .otherwise("other_bidder")
        .alias("role")
    )


def _negated_tender_day() -> Column:
    """Return the tender's negated epoch day, so that the latest tender in a range sorts first."""
    return F.coalesce(-F.unix_date("data_licitacao"), F.lit(MISSING_DATE_SENTINEL))


def _negated_commitment_day() -> Column:
    return F.coalesce(-F.unix_date("data_empenho"), F.lit(-MISSING_DATE_SENTINEL))
