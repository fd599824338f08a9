"""Enrich loans with county, metro and region.

The lookup tables have no broadcast hint. Spark broadcasts them after checking their size against
``spark.sql.autoBroadcastJoinThreshold``, and shuffles with skew handling if they ever exceed it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lendmark.operators.ranking import top_per_key
from lendmark.scaling import join_summary

# County names are not unique across states, so the join key includes the state.
COUNTY_KEY = ("state", "county")


def with_county(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Add county_code and metro, keeping the lowest code for duplicate counties in the lookup."""
    unique_counties = top_per_key(counties, COUNTY_KEY, ["county_code"], 1, "place")
    return join_summary(
        df, unique_counties.select(*COUNTY_KEY, "county_code", "metro"), COUNTY_KEY
    )


def with_region(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add the region of each row's state."""
    return df.join(states.select("state", "region"), "state", "left")


def enrich_loan_geography(
    loans: DataFrame, counties: DataFrame, states: DataFrame
) -> DataFrame:
    """Return every loan with its county, metro, region and match level (``placement``)."""
    placement = (
        when(col("metro").isNotNull(), "metro")
        .when(col("county_code").isNotNull(), "rural")
        .when(col("region").isNotNull(), "state_only")
        .otherwise("unplaced")
    )
    return with_region(with_county(loans, counties), states).select(
        *("program", "row_id", *COUNTY_KEY, "amount", "county_code", "metro", "region"),
        placement.alias("placement"),
    )
