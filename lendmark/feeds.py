"""Metadata for the four source feeds: files, columns, series and snapshot locations."""

from typing import NamedTuple

MACRO = "macro"
LABOR = "labor"
FORMATION = "formation"
LOANS = "loans"
FEEDS = (MACRO, LABOR, FORMATION, LOANS)

# Data dictionary spreadsheet for the loan columns. Stored with every loan pull but never parsed.
DICTIONARY = "dictionary"

# Top-level folders of the snapshot store.
MACRO_FOLDER = "fred-data-raw"
LABOR_FOLDER = "bls-data-raw"
FORMATION_FOLDER = "census-data-raw"
LOANS_7A_FOLDER = "sba-7a-raw"
LOANS_504_FOLDER = "sba-504-raw"
DICTIONARY_FOLDER = "sba-data-dictionary"

# The labor API's success status for a batch request, and the years of history it returns.
LABOR_SUCCESS = "REQUEST_SUCCEEDED"
LABOR_WINDOW_YEARS = 20

# File stems for weekly business formation data by geographic level, and the week-to-date lookup.
FORMATION_STEMS = {
    "us": "bfs_us_apps_weekly_nsa",
    "region": "bfs_region_apps_weekly_nsa",
    "state": "bfs_state_apps_weekly_nsa",
}
WEEK_DATES_STEM = "bfs_date_table"

# Regex for the weekly per-industry file stems. The capture group is the industry number.
INDUSTRY_STEM = r"bfs_ind(\d+)_apps_weekly_nsa"

PROGRAM_7A = "7A"
PROGRAM_504 = "504"
PROGRAMS = (PROGRAM_7A, PROGRAM_504)

# Columns common to both programs' loan files, in file order.
CORE_COLUMNS = (
    "asofdate",
    "program",
    "borrname",
    "borrstate",
    "borrzip",
    "grossapproval",
    "approvaldate",
    "firstdisbursementdate",
    "naicscode",
    "naicsdescription",
    "projectstate",
    "projectcounty",
    "businesstype",
    "loanstatus",
    "jobssupported",
)

# Additional loan columns: shared columns that no check requires, then program-specific columns.
OPTIONAL_COLUMNS = ("borrstreet", "terminmonths")
COLUMNS_7A = ("bankname", "guaranteedapproval", "initialinterestrate", "revolverstatus")
COLUMNS_504 = ("cdcname", "thirdpartylender", "thirdpartydollars")
LOAN_COLUMNS = CORE_COLUMNS + OPTIONAL_COLUMNS + COLUMNS_7A + COLUMNS_504

PAID = "PAID"
CHARGED_OFF = "CHARGED_OFF"
LOAN_STATUSES = ("COMMITTED", "CANCELLED", "ACTIVE", PAID, CHARGED_OFF)
BUSINESS_TYPES = ("CORPORATION", "INDIVIDUAL", "PARTNERSHIP")


class FiscalSlice(NamedTuple):
    """Fiscal year range of one loan file. ``last_year`` is None if the range is open-ended."""

    program: str
    stem: str
    first_year: int
    last_year: int | None


# Published loan files, split by program and fiscal year range.
FISCAL_SLICES = (
    FiscalSlice(PROGRAM_7A, "foia_7a_fy1991_fy1999", 1991, 1999),
    FiscalSlice(PROGRAM_7A, "foia_7a_fy2000_fy2009", 2000, 2009),
    FiscalSlice(PROGRAM_7A, "foia_7a_fy2010_fy2019", 2010, 2019),
    FiscalSlice(PROGRAM_7A, "foia_7a_fy2020_present", 2020, None),
    FiscalSlice(PROGRAM_504, "foia_504_fy1991_fy2009", 1991, 2009),
    FiscalSlice(PROGRAM_504, "foia_504_fy2010_present", 2010, None),
)


class Series(NamedTuple):
    """An economic time series. Series ids are only unique within a feed."""

    feed: str
    series_id: str


# Series used to enrich the marts with economic context.
FUNDS_RATE = Series(MACRO, "FEDFUNDS")
TREASURY_10Y = Series(MACRO, "DGS10")
UNEMPLOYMENT = Series(MACRO, "UNRATE")
MACRO_CPI = Series(MACRO, "CPIAUCSL")
RECESSION_PROBABILITY = Series(MACRO, "RECPROUSM156N")
LABOR_UNEMPLOYMENT = Series(LABOR, "LNS14000000")
BANK_TIGHTENING = Series(MACRO, "DRTSCILM")
BUSINESS_LOANS = Series(MACRO, "BUSLOANS")
GDP = Series(MACRO, "GDP")
PARTICIPATION = Series(LABOR, "LNS11300000")
EMPLOYMENT = Series(LABOR, "CES0000000001")
JOB_OPENINGS = Series(LABOR, "JTS000000000000000JOL")
HOURLY_WAGES = Series(LABOR, "CES0500000003")
LABOR_CPI = Series(LABOR, "CUUR0000SA0")
