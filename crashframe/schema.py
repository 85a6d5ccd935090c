"""Known tables, their column types, and the code labels the analyses test.

Columns are bound by name.  Extra columns are kept (they take part in the
exact-repeat removal) and the order of columns in a delivery does not matter.
"""

from __future__ import annotations

TABLE_NAMES = ("units", "persons", "charges", "damages", "endorsements", "restrictions")

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")

# Column name -> Spark SQL type, in delivery order, for each table.
COLUMN_TYPES: dict[str, dict[str, str]] = {
    "units": {
        "CRASH_ID": "bigint", "UNIT_NBR": "int", "UNIT_DESC_ID": "string",
        "VEH_PARKED_FL": "string", "VEH_HNR_FL": "string", "VEH_LIC_STATE_ID": "string",
        "VIN": "string", "VEH_MOD_YEAR": "string", "VEH_COLOR_ID": "string",
        "VEH_MAKE_ID": "string", "VEH_MOD_ID": "string", "VEH_BODY_STYL_ID": "string",
        "OWNR_ZIP": "string", "FIN_RESP_TYPE_ID": "string", "VEH_DMAG_SCL_1_ID": "string",
        "VEH_DMAG_SCL_2_ID": "string", "CONTRIB_FACTR_1_ID": "string",
        "CONTRIB_FACTR_2_ID": "string", "CONTRIB_FACTR_P1_ID": "string",
        "TOT_INJRY_CNT": "int", "DEATH_CNT": "int",
    },
    "persons": {
        "CRASH_ID": "bigint", "UNIT_NBR": "int", "PRSN_NBR": "int", "PRSN_TYPE_ID": "string",
        "PRSN_INJRY_SEV_ID": "string", "PRSN_AGE": "int", "PRSN_ETHNICITY_ID": "string",
        "PRSN_GNDR_ID": "string", "PRSN_REST_ID": "string", "PRSN_AIRBAG_ID": "string",
        "PRSN_HELMET_ID": "string", "PRSN_ALC_RSLT_ID": "string",
        "PRSN_DEATH_TIME": "timestamp_ntz", "TOT_INJRY_CNT": "int", "DEATH_CNT": "int",
        "DRVR_LIC_TYPE_ID": "string", "DRVR_LIC_STATE_ID": "string",
        "DRVR_LIC_CLS_ID": "string", "DRVR_ZIP": "string",
    },
    "charges": {
        "CRASH_ID": "bigint", "UNIT_NBR": "int", "PRSN_NBR": "int", "CHARGE": "string",
        "CITATION_NBR": "string",
    },
    "damages": {"CRASH_ID": "bigint", "DAMAGED_PROPERTY": "string"},
    "endorsements": {"CRASH_ID": "bigint", "UNIT_NBR": "int", "DRVR_LIC_ENDORS_ID": "string"},
    "restrictions": {"CRASH_ID": "bigint", "UNIT_NBR": "int", "DRVR_LIC_RESTRIC_ID": "string"},
}

# Columns the ten standard analyses read, per table; a run checks them first.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "units": (
        "CRASH_ID", "UNIT_NBR", "VIN", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID",
        "VEH_LIC_STATE_ID", "VEH_HNR_FL", "TOT_INJRY_CNT", "DEATH_CNT",
        "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID",
        "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID",
    ),
    "persons": (
        "CRASH_ID", "UNIT_NBR", "PRSN_GNDR_ID", "DEATH_CNT", "PRSN_TYPE_ID",
        "PRSN_AIRBAG_ID", "PRSN_ETHNICITY_ID", "DRVR_LIC_CLS_ID", "DRVR_LIC_TYPE_ID",
        "DRVR_ZIP",
    ),
    "charges": ("CRASH_ID", "UNIT_NBR", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
}

# Body styles that count as two-wheelers.
TWO_WHEELER_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")

# Body-style placeholders left out of the ethnicity ranking (two spaces after OTHER).
PLACEHOLDER_BODY_STYLES = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")

# Ethnicity placeholders left out of the ethnicity ranking.
PLACEHOLDER_ETHNICITIES = ("NA", "UNKNOWN")

# Vehicle damage-scale labels above level 4.
SEVERE_DAMAGE_LEVELS = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# Driver licence types that count as licensed in the speeding analysis.
LICENSED_DRIVER_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Commercial driver licence type.
COMMERCIAL_LICENCE_TYPE = "COMMERCIAL DRIVER LIC."

# The three contributing-factor columns of a unit.
CONTRIB_FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")

# Text that marks a damages row as "no damaged property" (null means the same).
NO_DAMAGE_TEXT = "NONE"

# Output formats the result writer supports.
OUTPUT_FORMATS = ("csv", "parquet", "json", "orc")
