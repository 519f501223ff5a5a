"""The indicator panel: codes, column names and risk blocks.

Operators take these as arguments, so any entity-period panel can be scored;
the values below are the preset for the yearly country indicators.
"""

from __future__ import annotations

# Indicator code -> wide column name, in panel column order.
INDICATOR_COLUMNS = {
    "NY.GDP.PCAP.KD.ZG": "gdp_pc_growth",
    "NY.GDP.MKTP.KD.ZG": "gdp_growth",
    "FP.CPI.TOTL.ZG": "inflation",
    "GC.DOD.TOTL.GD.ZS": "gov_debt_gdp",
    "DT.DOD.DECT.GN.ZS": "ext_debt_gni",
    "DT.TDS.DECT.EX.ZS": "debt_service_exports",
    "FI.RES.TOTL.MO": "reserves_months_imports",
    "SL.UEM.TOTL.ZS": "unemployment",
    "NE.TRD.GNFS.ZS": "trade_gdp",
    "BX.KLT.DINV.WD.GD.ZS": "fdi_inflows_gdp",
    "IT.NET.USER.ZS": "internet_users",
}
PANEL_CODES = list(INDICATOR_COLUMNS)
INDICATOR_NAMES = list(INDICATOR_COLUMNS.values())

# Indicators that get previous-row values and changes.
LAGGED = ["gdp_pc_growth", "gdp_growth", "inflation", "gov_debt_gdp", "ext_debt_gni",
          "debt_service_exports", "reserves_months_imports"]

TARGET_SOURCE = "gdp_pc_growth"
TARGET = "target_gdp_pc_growth_next_year"

# Subscore -> (input column, inverted). Reserves protect, so more is less risk.
RISK_COMPONENTS = {
    "inflation_score": ("inflation", False),
    "gov_debt_score": ("gov_debt_gdp", False),
    "ext_debt_score": ("ext_debt_gni", False),
    "debt_service_score": ("debt_service_exports", False),
    "reserves_score": ("reserves_months_imports", True),
}
INTERNAL_BLOCK = ["inflation_score", "gov_debt_score"]
EXTERNAL_BLOCK = ["ext_debt_score", "debt_service_score", "reserves_score"]

HIGH_RISK_THRESHOLD = 70.0
MEDIUM_RISK_THRESHOLD = 40.0
MIN_COMPONENTS = 3

# Default ingest window of the feed.
START_YEAR = 2020
END_YEAR = 2025

# Income levels a dimension row may carry.
ACCEPTED_INCOME_LEVELS = ["Low income", "Lower middle income", "Upper middle income", "High income"]

# Indicator codes that must not be stored.
DENIED_CODES = ["XQ.POP.DENS.IX", "XQ.ENR.SEC.ZS"]

FEATURES = (INDICATOR_NAMES + [f"lag_{c}" for c in LAGGED] + [f"d_{c}" for c in LAGGED])
