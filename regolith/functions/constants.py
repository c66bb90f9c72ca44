"""Physical constants and fixed lookups of the weathering budgets.

Values are the conventions of the simulator's post-processing and must stay
as written for results to agree with it.
"""

# grams of CO2 per mole of CO2, used by the flux budgets
CO2_G_PER_MOL = 44.01
# grams of CO2 per mole of CO2, used by the rock-composition potential
CO2_G_PER_MOL_ROCK = 44.009
# grams of CO2 per mole of silicate alkalinity (two CO2 per charge pair)
CO2_G_PER_MOL_SILICATE_ALK = 88.02
# g/m2 to t/ha
T_HA_PER_G_M2 = 0.01
# t CO2/ha per mol CO2/m2
K_CO2_T_HA = CO2_G_PER_MOL * T_HA_PER_G_M2

# terms never pruned from a flux series, and the pruning threshold
ALWAYS_KEPT_TERMS = ("adv", "tflx", "res")
NEGLIGIBLE_FLUX = 1e-7
# a series whose maximum is below this is drawn as effectively zero
NEAR_ZERO_FLUX = 1e-6

# organic and carbonate source terms of the soil CO2 budget
ORGANIC_TERMS = ("g1", "g2", "g3")
CARBONATE_TERMS = ("arg", "cc", "dlm")
# terms of a cation budget that are not sources
NON_SOURCE_TERMS = ("tflx", "adv", "res")

# base cations in label order
BASE_CATIONS = ("ca", "mg", "k", "na")

# theoretical CO2 uptake per tonne of rock used for the maximum removal
# rate: calcite, and every other feedstock
RCO2_CALCITE = 0.6
RCO2_OTHER = 0.3
CALCITE = "cc"

# default horizons (years) of the mean annual removal report
CDR_HORIZONS = (1.0, 5.0, 10.0, 15.0)

# the 16 profile products: (product, file family, unit, depth mean)
PROFILE_PRODUCTS = (
    ("adsorbed", "prof_aq(ads)", "mol/L", True),
    ("adsorbed_percCEC", "prof_aq(ads%cec)", "%cec", True),
    ("adsorbed_ppm", "prof_aq(adsppm)", "ppm", True),
    ("aqueous", "prof_aq", "mol/L", True),
    ("aqueous_total", "prof_aq(tot)", "mol/L", True),
    ("bulksoil", "bsd", None, False),
    ("exchange_total", "prof_ex(tot)", "mol/L", True),
    ("gas", "prof_gas", "atm", False),
    ("rate", "rate", "mol/m2/yr", True),
    ("soil_ph", "prof_aq", "mol/L", True),
    ("solid", "prof_sld", "mol/m3", True),
    ("solid_sp_saturation", "sat_sld", "X", True),
    ("solid_volumePercent", "prof_sld(v%)", "%vol", True),
    ("solid_weightPercent", "prof_sld(wt%)", "wt%", True),
    ("specific_surface_area", "ssa", "m2/g(?)", True),
    ("surface_area", "sa", "X", True),
)

# climate variables: (variable, scale, offset, floored at 1e-8 when not >= 0)
GRID_CONVERSIONS = (
    ("TS", 1.0, -273.15, False),
    ("PRECT", 86400.0 * 365.0 * 1000.0, 0.0, False),
    ("QFLX", 86400.0 * 365.0, 0.0, False),
    ("QRUNOFF", 86400.0 * 30.0, 0.0, True),
    ("H2OSOI", 1000.0, 0.0, True),
)
GRID_FLOOR = 1e-8

# forcing file variable per grid variable
FORCING_VARIABLES = (("TS", "T_temp"), ("QRUNOFF", "q_temp"), ("H2OSOI", "Wet_temp"))
# target soil depth (m) of the moisture forcing
SOIL_MOISTURE_DEPTH = 0.2
