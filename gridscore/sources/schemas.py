"""Fixed schemas for every input table and the text layouts it travels in.

Schemas are declared, never inferred: inference costs an extra pass and a
single '-' would turn a numeric column into text.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from ..functions.formulas import FACTOR_TECHS

# The 13 survey measures, in file order.
SURVEY_MEASURES = (
    "total_kwh", "grid_kwh", "waste_kwh", "solar_kwh", "fossil_kwh",
    "waste_tco2e", "solar_tco2e", "fossil_tco2e", "onsite_tco2e",
    "waste_cost", "solar_cost", "fossil_cost", "onsite_cost",
)
ONSITE_SOURCES = ("waste", "solar", "fossil")

ENERGY_SURVEYS = StructType(
    [StructField("supplier_id", LongType()), StructField("submission_id", LongType()),
     StructField("supplier_name", StringType()), StructField("country", StringType()),
     StructField("survey_year", IntegerType()), StructField("submitted_at", TimestampType()),
     StructField("source_format", StringType())]
    + [StructField(m, DoubleType()) for m in SURVEY_MEASURES])
SURVEY_COLUMNS = tuple(f.name for f in ENERGY_SURVEYS.fields)

GREEN_POTENTIAL = StructType([StructField("supplier_id", LongType()),
                              StructField("tech", StringType()),
                              StructField("max_kwh", DoubleType())])

SURVEY_UPLOADS = StructType([StructField("upload_id", LongType()),
                             StructField("uploaded_at", TimestampType()),
                             StructField("file_name", StringType()),
                             StructField("file_format", StringType()),
                             StructField("content", StringType())])

FACTOR_COLUMNS = tuple(f"{t}_{k}" for t in FACTOR_TECHS for k in ("lcoe", "co2e"))
COUNTRY_FACTORS = StructType([StructField("country", StringType())]
                             + [StructField(c, DoubleType()) for c in FACTOR_COLUMNS])

COUNTRY_ALIASES = StructType([StructField("alias", StringType()),
                              StructField("canonical", StringType())])

ONSITE_TARIFFS = StructType([StructField("country", StringType())]
                            + [StructField(f"{s}_tariff", DoubleType()) for s in ONSITE_SOURCES])

# Raw country statistics: every column but country is text.
STATS_COLUMNS = {
    "solar_stats": ("pv_mw", "csp_mw", "capacity_mw", "consumption_gwh", "generation_gwh", "share"),
    "wind_stats": ("capacity_mw", "onshore_mw", "offshore_mw", "consumption_gwh",
                   "generation_gwh", "share"),
    "hydro_stats": ("capacity_mw", "generation_gwh", "consumption_gwh"),
    "geo_stats": ("capacity_mw", "generation_gwh", "direct_use_mwt", "direct_use_gwh"),
    "nuclear_stats": ("reactors_running", "running_gw", "reactors_building", "building_gw",
                      "supplied_gwh", "share"),
    "waste_stats": ("capacity_mw", "generation_gwh", "waste_kg_per_head"),
    "gas_stats": ("reserves_bcm", "reserves_bcf", "production_bcm", "production_bcf",
                  "rp_years", "_c6", "_c7"),
}
# Trailing unnamed gas columns: junk, never parsed.
GAS_JUNK_COLUMNS = ("_c6", "_c7")
# Nuclear columns that are counts rather than measures.
NUCLEAR_COUNT_COLUMNS = ("reactors_running", "reactors_building")


def stats_schema(table: str) -> StructType:
    return StructType([StructField("country", StringType())]
                      + [StructField(c, StringType()) for c in STATS_COLUMNS[table]])


TABLE_SCHEMAS = {
    "energy_surveys": ENERGY_SURVEYS,
    "green_potential": GREEN_POTENTIAL,
    "survey_uploads": SURVEY_UPLOADS,
    "country_factors": COUNTRY_FACTORS,
    "country_aliases": COUNTRY_ALIASES,
    "onsite_tariffs": ONSITE_TARIFFS,
    **{t: stats_schema(t) for t in STATS_COLUMNS},
}

# Headers of the statistics files we write; files are read by position.  As in
# files from other sources, two nuclear names differ only in case, one begins
# with a blank, and the last two gas columns have no name.
STATS_CSV_HEADERS = {
    "solar_stats": ("Country", "PV, MW", "Solar thermal, MW", "All solar, MW", "Solar used, GWh",
                    "Solar produced, GWh", "Solar part of capacity, %"),
    "wind_stats": ("Country", "All wind, MW", "Wind on land, MW", "Wind at sea, MW", "Wind used, GWh",
                   "Wind produced, GWh", "Wind part of capacity, %"),
    "hydro_stats": ("Country", "Hydro, MW", "Hydro produced, GWh", "Hydro used, GWh"),
    "geo_stats": ("Country", "Geothermal power, MW", "Geothermal power produced, GWh",
                  "Geothermal heat, MWt", "Geothermal heat used, GWh"),
    "nuclear_stats": ("Country", "Reactors running", "Running reactors, GW", "Planned Reactors",
                      "Planned reactors", "Nuclear delivered, GWh", " nuclear part of electricity, %"),
    "waste_stats": ("Country", "Waste to energy, MW", "Waste to energy produced, GWh", "Waste per head, kg"),
    "gas_stats": ("Country", "Gas left, bcm", "Gas left, bcf", "Gas extracted, bcm", "Gas extracted, bcf",
                  "Years of gas left", "", ""),
}

# Older survey file: tab-separated, CRLF, the first 12 columns, country
# column named 'Region/Country'.
SURVEY_CSV_COLUMNS = ("supplier_id", "supplier_name", "country") + SURVEY_MEASURES
LEGACY_SURVEY_COLUMNS = SURVEY_CSV_COLUMNS[:12]
SURVEY_CSV = StructType([ENERGY_SURVEYS[c] for c in SURVEY_CSV_COLUMNS])
LEGACY_SURVEY_TSV = StructType([ENERGY_SURVEYS[c] for c in LEGACY_SURVEY_COLUMNS])

# Factors as JSON Lines: 'Country' and '<T>.LCoE' / '<T>.CO2e' keys, where the
# dot is part of the key.  Source technology names, mapped to ours.
FACTOR_JSON_TECHS = (("Solar", "solar"), ("Wind", "wind"), ("Geo", "geo"), ("Hydro", "hydro"),
                     ("WasteToE", "waste"), ("Nuclear", "nuclear"), ("Gas", "gas"),
                     ("Coal", "coal"))
FACTOR_JSON_KEYS = {f"{src}.{suffix}": f"{ours}_{kind}"
                    for src, ours in FACTOR_JSON_TECHS
                    for suffix, kind in (("LCoE", "lcoe"), ("CO2e", "co2e"))}
FACTORS_JSON = StructType([StructField("Country", StringType())]
                          + [StructField(k, DoubleType()) for k in FACTOR_JSON_KEYS])
