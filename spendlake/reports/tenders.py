"""Tender reports: bid competition and spending against tenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.numbers import TOTAL_TYPE, total
from spendlake.layouts import BID_DISQUALIFIED, BID_WON
from spendlake.model import BID_KEY, TENDER
from spendlake.operators.joins import lookup
from spendlake.operators.ranking import top_n_per_key
from spendlake.reports.spending import count_and_total

_KEY = list(TENDER.key)


def execution(tenders: DataFrame, commitments: DataFrame) -> DataFrame:
    """Compare each tender's value with its committed total, and find the date the value was first exceeded.

    Commitments are pre-aggregated by day, so the running total is computed over one row per tender and date.
    """
    daily = (
        commitments.filter(F.col("num_licitacao").isNotNull())
        .groupBy(*_KEY, "data_empenho")
        .agg(*count_and_total())
    )
    commitment_date = F.col("data_empenho")
    tender_value = F.col("valor_licitacao")
    running_total = F.sum("total_empenhado").over(
        Window.partitionBy(*_KEY).orderBy(commitment_date.asc_nulls_last())
    )
    n_before_tender = F.when(
        commitment_date < F.col("data_licitacao"), F.col("n_empenhos")
    ).otherwise(0)
    return (
        tenders.select(*_KEY, "data_licitacao", "valor_licitacao")
        .join(daily, _KEY, "left")
        .withColumn("exceeded", running_total > tender_value)
        .groupBy(*_KEY, "valor_licitacao")
        .agg(
            F.coalesce(F.sum("n_empenhos"), F.lit(0)).alias("n_empenhos"),
            total("total_empenhado").alias("total_empenhado"),
            (tender_value - total("total_empenhado")).cast(TOTAL_TYPE).alias("balance"),
            F.sum(n_before_tender).alias("n_early"),
            F.min(F.when(F.col("exceeded"), commitment_date)).alias("exceeded_on"),
        )
    )


def summarize_spending_by_tender_link(
    commitments: DataFrame, tenders: DataFrame, bids: DataFrame
) -> DataFrame:
    """Break down yearly municipal spending by whether it references a tender and by the supplier's bid outcome."""
    known_tenders = tenders.select(*_KEY, F.lit(True).alias("has_tender"))
    outcomes = bids.select(
        *BID_KEY, F.col("situacao_proposta").eqNullSafe(BID_WON).alias("won")
    )
    link_type = (
        F.when(F.col("num_licitacao").isNull(), "no_tender")
        .when(F.col("has_tender").isNull(), "unknown_tender")
        .when(F.col("won").isNull(), "not_bidder")
        .when(F.col("won"), "winner")
        .otherwise("other_bidder")
    )
    # Unit and supplier are irrelevant without a tender. Nulling them lets most rows be aggregated before the joins.
    bid_key = [
        F.when(F.col("num_licitacao").isNotNull(), F.col(name)).alias(name)
        for name in BID_KEY
    ]
    totals_by_bid = commitments.groupBy("cod_municipio", "ano", *bid_key).agg(
        *count_and_total()
    )
    return (
        lookup(lookup(totals_by_bid, known_tenders, _KEY), outcomes, BID_KEY)
        .groupBy("cod_municipio", "ano", link_type.alias("link"))
        .agg(
            F.sum("n_empenhos").alias("n_empenhos"),
            total("total_empenhado").alias("total_empenhado"),
        )
    )


def summarize_competition(tenders: DataFrame, bids: DataFrame) -> DataFrame:
    """Return each tender's bidder and winner counts, two lowest valid offers, and whether only higher offers won."""
    outcome = F.col("situacao_proposta")
    offer = F.col("offer")
    is_valid = (F.col("valor_proposta") > 0) & ~outcome.eqNullSafe(BID_DISQUALIFIED)
    offers = bids.select(
        *_KEY,
        (outcome == BID_WON).alias("won"),
        F.when(is_valid, F.col("valor_proposta")).alias("offer"),
    )
    bid_stats = offers.groupBy(*_KEY).agg(
        F.count("*").alias("n_bidders"),
        F.count_if("won").alias("n_winners"),
        F.min(offer).alias("lowest_offer"),
        (F.min(F.when(F.col("won"), offer)) > F.min(offer)).alias("lowest_lost"),
    )
    second_lowest_offers = (
        top_n_per_key(offers.filter(offer.isNotNull()), _KEY, [offer], 2)
        .filter(F.col("position") == 2)
        .select(*_KEY, offer.alias("second_offer"))
    )
    return (
        tenders.join(bid_stats, _KEY, "left")
        .join(second_lowest_offers, _KEY, "left")
        .fillna(0, ["n_bidders", "n_winners"])
        .select(
            *_KEY,
            "modalidade",
            "n_bidders",
            "n_winners",
            "lowest_offer",
            "second_offer",
            "lowest_lost",
        )
    )
