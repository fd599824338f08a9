"""Default manifest of the files expected from a daily pull of the public feeds."""

from pyspark.sql import DataFrame, SparkSession

from lendmark import feeds
from lendmark.sources.schemas import TABLE_SCHEMAS

# Freshness thresholds: maximum age in days of the latest observation in each series.
MACRO_MAX_AGE_DAYS = {
    "FEDFUNDS": 75,
    "DGS10": 7,
    "UNRATE": 75,
    "GDP": 240,
    "CPIAUCSL": 75,
    "BUSLOANS": 75,
    "DRTSCILM": 150,
    "RECPROUSM156N": 120,
}
LABOR_MAX_AGE_DAYS = {
    "LNS14000000": 75,
    "CES0000000001": 75,
    "CES0500000003": 75,
    "CUUR0000SA0": 75,
    "LNS11300000": 75,
    "JTS000000000000000JOL": 90,
}

# Formation files: (stem, label, minimum row count).
FORMATION_MIN_ROWS = (
    (feeds.FORMATION_STEMS["us"], "national", 100),
    (feeds.FORMATION_STEMS["region"], "regional", 400),
    (feeds.FORMATION_STEMS["state"], "state", 5_000),
    (feeds.WEEK_DATES_STEM, "date lookup", 100),
)

# Loan files: stem -> (minimum size in MB, maximum size in MB, minimum row count).
LOAN_BOUNDS = {
    "foia_7a_fy1991_fy1999": (50, 250, 100_000),
    "foia_7a_fy2000_fy2009": (150, 500, 200_000),
    "foia_7a_fy2010_fy2019": (100, 400, 100_000),
    "foia_7a_fy2020_present": (50, 300, 100_000),
    "foia_504_fy1991_fy2009": (15, 100, 30_000),
    "foia_504_fy2010_present": (20, 150, 30_000),
}


def build_default_manifest(spark: SparkSession) -> DataFrame:
    """Build the manifest used when the input folder has no ``feed_manifest`` table."""
    entries = []

    def add_entry(feed: str, folder: str, entity: str, **extra_fields: object) -> None:
        ordinal = 1 + sum(entry["feed"] == feed for entry in entries)
        entries.append(
            {
                "entity": entity,
                "feed": feed,
                "ord": ordinal,
                "prefix": folder,
                **extra_fields,
            }
        )

    for series_id, max_age_days in MACRO_MAX_AGE_DAYS.items():
        add_entry(feeds.MACRO, feeds.MACRO_FOLDER, series_id, max_age_days=max_age_days)
    for series_id, max_age_days in LABOR_MAX_AGE_DAYS.items():
        add_entry(feeds.LABOR, feeds.LABOR_FOLDER, series_id, max_age_days=max_age_days)
    for stem, label, min_rows in FORMATION_MIN_ROWS:
        add_entry(
            feeds.FORMATION,
            feeds.FORMATION_FOLDER,
            stem,
            label=label,
            min_rows=min_rows,
        )
    for program, stem, first_year, last_year in feeds.FISCAL_SLICES:
        min_mb, max_mb, min_rows = LOAN_BOUNDS[stem]
        add_entry(
            feeds.LOANS,
            (
                feeds.LOANS_504_FOLDER
                if program == feeds.PROGRAM_504
                else feeds.LOANS_7A_FOLDER
            ),
            stem,
            label=f"{program}, fiscal {first_year} to {last_year or 'present'}",
            min_rows=min_rows,
            min_mb=float(min_mb),
            max_mb=float(max_mb),
        )
    return spark.createDataFrame(entries, TABLE_SCHEMAS["feed_manifest"])
