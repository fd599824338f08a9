"""Lender market share by metro and sector, and similarity between metros.

Lender cardinality grows with the data and may be heavily skewed toward one market, so no window
partition here spans all lenders in a market.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, desc, lit, when

from lendmark.functions.numbers import sum_dollars, safe_divide, total
from lendmark.functions.periods import lag_by_periods
from lendmark.operators.geography import with_county
from lendmark.operators.neighbors import nearest_profiles
from lendmark.operators.ranking import top_per_key, with_amount_rank
from lendmark.operators.volume import aggregate_volume
from lendmark.scaling import checkpoint

MARKET_KEY = ("market_type", "market")


def _explode_markets(loans: DataFrame, counties: DataFrame) -> DataFrame:
    """Unpivot each loan with a lender into a metro row and a sector row, dropping null markets."""
    enriched = with_county(loans, counties).filter(col("lender").isNotNull())
    id_columns = ["lender", "approval_date", "fiscal_year", "amount"]
    markets = enriched.unpivot(id_columns, ["metro", "sector"], *MARKET_KEY)
    return markets.filter(col("market").isNotNull())


def yearly_shares(loans: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute each lender's share and rank per market and fiscal year, with prior-year values."""
    market_year_key = [*MARKET_KEY, "fiscal_year"]
    lender_volume = checkpoint(
        aggregate_volume(_explode_markets(loans, counties), *market_year_key, "lender")
    )
    ranked = with_amount_rank(lender_volume, market_year_key, "amount", "lender_rank")
    market_lender_key = [*MARKET_KEY, "lender"]
    return ranked.withColumn("share", safe_divide("amount", "total")).select(
        *lender_volume.columns,
        "share",
        "lender_rank",
        lag_by_periods("share", market_lender_key, "fiscal_year").alias(
            "previous_share"
        ),
        lag_by_periods("lender_rank", market_lender_key, "fiscal_year").alias(
            "previous_rank"
        ),
    )


def largest_lenders(loans: DataFrame, counties: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` lenders by amount in each market, with their share of the market total."""
    lender_volume = checkpoint(
        aggregate_volume(_explode_markets(loans, counties), *MARKET_KEY, "lender")
    )
    totals = lender_volume.groupBy(*MARKET_KEY).agg(sum_dollars().alias("total"))
    top_lenders = top_per_key(
        lender_volume, MARKET_KEY, [desc("amount"), "lender"], k, "lender_rank"
    )
    return top_lenders.join(totals, list(MARKET_KEY)).select(
        *MARKET_KEY,
        "lender_rank",
        "lender",
        "loans",
        "amount",
        safe_divide("amount", "total").alias("share"),
    )


def momentum(loans: DataFrame, counties: DataFrame, end_date: date) -> DataFrame:
    """Compare each market's trailing twelve months through ``end_date`` with the previous twelve.

    A lender counts as entered if active only in the current period, and left if only in the previous.
    """
    approval_date = col("approval_date")
    period_end = lit(end_date)
    recent_loans = loans.filter(
        (approval_date > add_months(period_end, -24)) & (approval_date <= period_end)
    )
    is_current_period = approval_date > add_months(period_end, -12)
    lender_volume = (
        _explode_markets(recent_loans, counties)
        .groupBy(*MARKET_KEY, "lender")
        .agg(
            count_if(is_current_period).alias("n_now"),
            count_if(~is_current_period).alias("n_then"),
            sum_dollars(when(is_current_period, col("amount"))).alias("now"),
            sum_dollars(when(~is_current_period, col("amount"))).alias("then"),
        )
    )
    return lender_volume.groupBy(*MARKET_KEY).agg(
        total("n_now").alias("loans"),
        sum_dollars("now").alias("amount"),
        total("n_then").alias("previous_loans"),
        sum_dollars("then").alias("previous_amount"),
        (safe_divide(sum_dollars("now"), sum_dollars("then")) - 1).alias("growth"),
        count_if(col("n_now") > 0).alias("lenders"),
        count_if(col("n_then") == 0).alias("lenders_entered"),
        count_if(col("n_now") == 0).alias("lenders_left"),
    )


def concentration(loans: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and top-four lender share per metro and sector."""
    group_key = ["metro", "sector"]
    enriched = with_county(loans, counties).dropna(subset=[*group_key, "lender"])
    lender_volume = checkpoint(
        enriched.groupBy(*group_key, "lender").agg(sum_dollars().alias("amount"))
    )
    totals = lender_volume.groupBy(*group_key).agg(
        count("*").alias("lenders"),
        sum_dollars().alias("amount"),
        F.sum(F.pow("amount", 2)).alias("squares"),
    )
    top_four = top_per_key(lender_volume, group_key, [desc("amount")], 4, "place")
    top_four = top_four.groupBy(*group_key).agg(sum_dollars().alias("top_four"))
    return totals.join(top_four, group_key).select(
        *group_key,
        "lenders",
        "amount",
        safe_divide("squares", F.pow("amount", 2)).alias("hhi"),
        safe_divide("top_four", "amount").alias("top4_share"),
    )


def peer_metros(loans: DataFrame, counties: DataFrame, k: int) -> DataFrame:
    """Find each metro's ``k`` nearest neighbors by cosine similarity of loan amounts per industry."""
    enriched = with_county(loans, counties).dropna(subset=["metro", "naics"])
    industry_mix = enriched.groupBy("metro", "naics").agg(
        F.sum("amount").cast("double")
    )
    peers = nearest_profiles(industry_mix.toDF("name", "feature", "weight"), k)
    return peers.toDF("metro", "peer_rank", "peer", "cosine")
