"""The six-country, nine-supplier case of the original scorecard job.

Country statistics, factors and supplier surveys are the values of the
original job's inputs; hydro generation and consumption are invented (its
hydro file is missing) so that the indicators take their saved values.
"""

from __future__ import annotations

import datetime as dt

from gridscore.sources.schemas import TABLE_SCHEMAS

COUNTRIES = ("Germany", "China", "Spain", "Brazil", "Japan", "USA")

# (consumption_gwh, generation_gwh, share) per country; None is '-'.
SOLAR = {"Germany": (38432, 36056, 17.2), "China": (39200, 25007, 18.9),
         "Spain": (13874, 13673, 2.4), "Brazil": (None, 61, None),
         "Japan": (30915, 26534, 15.4), "USA": (39000, 24603, 11.1)}
# (capacity_mw, consumption_gwh, generation_gwh, share)
WIND = {"Germany": (44947, 87975, 57357, 10.4), "China": (145104, 185100, 158271, 33.4),
        "Spain": (23008, 49289, 52013, 5.3), "Brazil": (8715, 21737, 12210, 2),
        "Japan": (3035, 5398, 2196, 0.7), "USA": (72578, 192855, 183892, 17.2)}
GEO = {"Germany": 38, "China": 27, "Spain": None, "Brazil": None, "Japan": 533, "USA": 3567}
# (reactors_building, share)
NUCLEAR = {"Germany": (0, 14.1), "China": (24, 3), "Spain": (0, 20.3), "Brazil": (1, 2.8),
           "Japan": (2, 0.5), "USA": (5, 19.5)}
WASTE = {"Germany": 1888, "Spain": 251, "Japan": 1501, "USA": 2254}
GAS = {"Germany": 5.4, "China": 27.8, "Spain": 0, "Brazil": 18.5, "Japan": 4.2, "USA": 13.6}
# (capacity_mw, generation_gwh, consumption_gwh)
HYDRO = {"Germany": (11258, 1000, 800), "China": (319370, 1000, 1000),
         "Spain": (18561, 1000, 800), "Brazil": (91650, 1000, 800),
         "Japan": (49905, 1000, 1000), "USA": (101755, 1000, 1000)}

# Per technology: cost USD/kWh and emissions g/kWh, per country in COUNTRIES order.
FACTORS = {
    "solar": ((0.12, 54), (0.1, 52), (0.11, 54), (0.15, 50), (0.12, 54), (0.12, 54)),
    "wind": ((0.11, 12), (0.1, 11), (0.1, 12), (0.12, 13), (0.12, 14), (0.1, 12)),
    "geo": ((0.15, 230), (0.17, 200), (0.17, 200), (-1, 200), (0.17, 200), (0.17, 200)),
    "hydro": ((0.08, 0.11), (0.07, 0.11), (0.08, 0.11), (0.05, 0.11), (0.05, 0.11), (0.05, 0.11)),
    "waste": ((0.06, 80), (0.06, 100), (0.06, 100), (0.06, 100), (0.06, 100), (0.06, 100)),
    "nuclear": ((0.11, 12), (0.11, 12), (0.13, 12), (0.15, 12), (0.13, 12), (0.13, 12)),
    "gas": ((0.1, 477), (0.08, 487), (0.08, 477), (0.08, 497), (0.08, 477), (0.08, 477)),
    "coal": ((0.05, 1011), (0.04, 1001), (0.05, 1001), (0.05, 1101), (0.07, 1001), (0.05, 1001)),
}

# supplier_id, country, grid_kwh, waste_kwh, solar_kwh, fossil_kwh, onsite_tco2e, onsite_cost
SUPPLIERS = (
    (3180423, "USA", 15000, 500, 4500, 5000, 5.756, 1055),
    (3180522, "Japan", 4000, 1000, 3000, 5400, 6.164, 996),
    (3180609, "Japan", 20000, 500, 1000, 500, 0.638, 225),
    (11428543, "China", 12000, 0, 0, 300, 0.33, 18),
    (12408579, "Germany", 50000, 0, 1000, 2000, 2.248, 290),
    (14028627, "USA", 9000, 0, 10000, 14000, 15.88, 2480),
    (14429026, "USA", 8000, 0, 3000, 4000, 4.544, 730),
    (85570644, "Brazil", 30000, 0, 3500, 500, 0.718, 665),
    (86551764, "Spain", 10000, 0, 0, 2000, 2.2, 140),
)

# Saved results of the original job (its extended result file):
# grid_tco2e, grid_cost, total_tco2e, total_cost, cost_score, co2e_score, saved_tco2e,
# all_solar_kwh, all_fossil_kwh, all_hydro_kwh, all_nuclear_kwh, all_wind_kwh
COMPAT_EXPECTED = {
    3180423: (0.350689281, 1808.591446, 6.106689281, 2863.591446, 4.753086621, 4.289443413,
              5.698546978, 6165, 8297.817107, 3617.182893, 2925, 2580),
    3180522: (0.346924967, 230.2042834, 6.510924967, 1226.204283, 2.172718619, 4.520660812,
              1.739166409, 3616, 8863.591433, 460.4085667, 20, 28),
    3180609: (1.734624835, 1151.021417, 2.372624835, 1376.021417, 2.408816316, 2.153608558,
              1.951657043, 4080, 17817.95717, 2302.042834, 100, 140),
    11428543: (0.025779437, 6175.050116, 0.355779437, 6193.050116, 10, 1, 15.42998436, 2268,
               300, 8821.500165, 360, 4008),
    12408579: (3.201920778, 1041.966761, 5.449920778, 1331.966761, 2.339390326, 3.913780625,
               2.693053645, 9600, 33247.54155, 1302.458451, 7050, 5200),
    14028627: (0.210413569, 1085.154868, 16.09041357, 3565.154868, 5.858684518, 10, 7.094658187,
               10999, 15978.69026, 2170.309736, 1755, 1548),
    14429026: (0.187034283, 964.5821048, 4.731034283, 1694.582105, 2.910837966, 3.502587178,
               3.372218388, 3888, 5758.83579, 1929.16421, 1560, 1376),
    85570644: (2.451603253, 3154.905336, 3.169603253, 3819.905336, 6.260147269, 2.609469539,
               8.41059117, 3500, 22750.18933, 6309.810671, 840, 600),
    86551764: (0.654830819, 342.0490264, 2.854830819, 482.0490264, 1, 2.429423922, 0.964995869,
               240, 8482.438717, 427.561283, 2030, 530),
}
COMPAT_COLUMNS = ("grid_tco2e", "grid_cost", "total_tco2e", "total_cost", "cost_score",
                  "co2e_score", "saved_tco2e", "all_solar_kwh", "all_fossil_kwh", "all_hydro_kwh",
                  "all_nuclear_kwh", "all_wind_kwh")

# Corrected arithmetic: total_tco2e, total_cost, cost_score, co2e_score, best_tech, saved_tco2e
CORRECTED_EXPECTED = {
    3180423: (10.12940, 2284.55000, 4.88399, 3.84830, "wind", 4.54625),
    3180522: (9.07641, 1300.19183, 2.20745, 3.53813, "wind", 1.84411),
    3180609: (15.20007, 1745.95914, 3.41952, 5.34194, "wind", 2.47635),
    11428543: (0.45989, 1015.34498, 1.43293, 1.00000, "wind", 2.52973),
    12408579: (31.01341, 4166.07375, 10.00000, 10.00000, "hydro", 8.42323),
    14028627: (18.50404, 3217.73000, 7.42138, 6.31518, "wind", 6.40328),
    14429026: (6.87648, 1385.76000, 2.44011, 2.89010, "wind", 2.75766),
    85570644: (25.23403, 2291.00000, 4.90153, 8.29760, "hydro", 5.04428),
    86551764: (9.02294, 856.12684, 1.00000, 3.52238, "hydro", 1.71385),
}
# Expected per country: solar, wind, hydro, geo, nuclear, waste, gas indicators,
# total_capacity_mw, hydro_share.
COUNTRY_EXPECTED = {
    "Germany": (1, 1, 1, 1, -1, 1, -1, 432182.6923, 2.604916902),
    "China": (1, 1, 0, 1, 1, -1, 0, 434443.1138, 73.51250138),
    "Spain": (1, -1, 1, -1, -1, 1, -1, 434113.2075, 4.27561283),
    "Brazil": (-1, 1, 1, -1, 0, -1, -1, 435750, 21.03270224),
    "Japan": (1, 1, 0, 1, 0, 1, -1, 433571.4286, 11.51021417),
    "USA": (1, 1, 0, 1, 1, 1, -1, 421965.1163, 24.11455262),
}


def _text(v):
    return "-" if v is None else str(v)


def write_tables(spark, folder: str) -> None:
    """Writes the golden case as Parquet tables with the library's schemas."""
    def save(name, rows):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    save("solar_stats", [(c, "0", "-", "0", _text(s[0]), _text(s[1]), _text(s[2]))
                         for c, s in SOLAR.items()])
    save("wind_stats", [(c, _text(w[0]), "-", "-", _text(w[1]), _text(w[2]), _text(w[3]))
                        for c, w in WIND.items()])
    save("hydro_stats", [(c, *map(_text, h)) for c, h in HYDRO.items()])
    save("geo_stats", [(c, _text(g), "-", "-", "-") for c, g in GEO.items()])
    save("nuclear_stats", [(c, "1", "1", _text(n[0]), "1", "1", _text(n[1]))
                           for c, n in NUCLEAR.items()])
    save("waste_stats", [(c, _text(w), "-", "-") for c, w in WASTE.items()])
    save("gas_stats", [(c, "-", "-", "-", "-", _text(g), None, None) for c, g in GAS.items()])
    factor_rows = []
    for i, c in enumerate(COUNTRIES):
        row = [c]
        for t in ("solar", "wind", "geo", "hydro", "waste", "nuclear", "gas", "coal"):
            row += [float(FACTORS[t][i][0]), float(FACTORS[t][i][1])]
        factor_rows.append(tuple(row))
    save("country_factors", factor_rows)
    save("country_aliases", [("United States", "USA")])
    save("onsite_tariffs", [(c, 0.06, 0.15, 0.07) for c in COUNTRIES])
    t0 = dt.datetime(2017, 1, 1)
    surveys = []
    for i, (sid, c, grid, waste, solar, fossil, tco2e, cost) in enumerate(SUPPLIERS):
        surveys.append((sid, 1000 + i, f"Supplier {sid}", c, 2016, t0, "csv",
                        float(grid + waste + solar + fossil), float(grid), float(waste),
                        float(solar), float(fossil), None, None, None, tco2e,
                        None, None, None, float(cost)))
    save("energy_surveys", surveys)
    save("green_potential", [(s[0], "solar", 1000.0) for s in SUPPLIERS])
