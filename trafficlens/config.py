"""Constants of the hotspot workload, stated once.

They are the defaults of the job functions; every function takes its own parameters, so a
caller can re-target another city or another scoring policy without editing this file.
"""

from __future__ import annotations

# City box in WGS84 degrees, all edges inclusive: (lat_min, lat_max, lon_min, lon_max).
CITY_BOX = (12.8, 13.1, 77.4, 77.8)

# Offence flags: a flag is true when the upper-cased offence text contains any phrase.
OFFENCE_PHRASES = {
    "is_parking": ("PARKING",),
    "is_helmet": ("HELMET",),
    "is_one_way": ("ONE WAY", "NO ENTRY"),
    "is_plate": ("NUMBER PLATE",),
}

# Two-wheeler vehicle classes, matched as substrings of the upper-cased vehicle text.
TWO_WHEELER_PHRASES = ("SCOOTER", "MOTOR CYCLE", "MOPED")

# Grid cells: coordinates times this scale, rounded half to even (cells of about 11 m).
CELL_SCALE = 10000

# Density clustering: neighbours lie within EPS_CELLS cells, core cells have MIN_CELLS.
EPS_CELLS = 5
MIN_CELLS = 3
# Upper bound on connected-components rounds before the clustering fails loudly.
MAX_CC_ROUNDS = 60

# Number of hotspots kept, by ticket count, before any enrichment.
TOP_HOTSPOTS = 60

# Distance joins.
ROAD_RADIUS_M = 150.0
POI_RADIUS_M = 250.0
EARTH_RADIUS_M = 6371008.8
METRES_PER_DEGREE = 111195.08

# Road classes that count as major roads when choosing a hotspot's road.
MAJOR_ROAD_CLASSES = ("motorway", "trunk", "primary", "secondary", "tertiary")

# Points of interest that raise disruption: amenity substrings, case-sensitive.
SENSITIVE_AMENITIES = (
    "hospital", "school", "university", "college", "bus_station", "subway_station", "mall",
)
UNNAMED_POI = "Unnamed POI"
POI_DETAILS_KEEP = 3
NO_POIS_TEXT = "None"

# Disruption weight per road class (case-sensitive lookup); other classes weigh 1.0.
ROAD_WEIGHTS = {
    "motorway": 3.5, "trunk": 3.5, "primary": 3.0, "secondary": 2.2, "tertiary": 1.6,
    "unclassified": 1.2, "residential": 1.0, "service": 0.8, "living_street": 0.8,
}
DEFAULT_ROAD_WEIGHT = 1.0

# Vehicles per hour per lane by lower-cased road class; other classes carry 200.
VEHICLES_PER_LANE = {
    "motorway": 1200.0, "trunk": 1200.0, "primary": 1200.0, "secondary": 800.0, "tertiary": 500.0,
}
DEFAULT_VEHICLES_PER_LANE = 200.0

# POI multiplier tiers, first match wins, searched in the lower-cased POI summary.
POI_MULTIPLIER_TIERS = (
    (1.5, ("hospital",)),
    (1.3, ("subway_station", "bus_station", "transit")),
    (1.1, ("school", "college", "university", "mall")),
)
DEFAULT_POI_MULTIPLIER = 1.0

# Road tag defaults when no road is known or a tag is missing.
ROAD_DEFAULTS = {"highway": "residential", "name": "Unnamed Road", "lanes": "2", "maxspeed": "40"}
DEFAULT_LANES = 2.0
DEFAULT_SPEED_KMH = 40.0

# BPR delay model.
LANE_CAPACITY = 1500.0
MIN_CAPACITY = 300.0
BPR_ALPHA = 0.15
BPR_BETA = 4

# Cost of one vehicle-hour of delay in rupees, and kilograms of CO2 per vehicle-hour.
INR_PER_VEHICLE_HOUR = 250.0
CO2_KG_PER_VEHICLE_HOUR = 0.42

# Fallback forecast: ticket count spread over this many periods (five months of 30 days).
FALLBACK_PERIODS = 150

# Clearance slider: 0 to 100 percent in steps of 5.
CLEARANCE_RATES = tuple(range(0, 101, 5))
CAR_LENGTH_M = 4.5

# Map colour bands (RGBA) by disruption index, with strict lower cuts.
SEVERITY_CUTS = (8000.0, 15000.0)
COLOR_HIGH = (240, 82, 82, 220)
COLOR_MEDIUM = (255, 159, 10, 220)
COLOR_LOW = (250, 204, 21, 220)
RADIUS_MIN = 60.0
RADIUS_SPAN = 240.0

# Enforcement unit by two-wheeler share (percent, inclusive).
WHEEL_LOCK_SHARE_PCT = 55.0
UNIT_WHEEL_LOCK = "1 Wheel-Locking Patrol Unit"
UNIT_TOW = "2 Tow-Trucks"
TEAM_WHEEL_LOCK = "Wheel-Locking Unit"
TEAM_TOW = "Towed Dispatch"

# Display names.
UNNAMED_ROAD = "Unnamed Road"

# Forecaster.
FOREST_TREES = 100
HOLDOUT_DEPTH = 12
SERVED_DEPTH = 14
FOREST_SEED = 42
HOLDOUT_FRACTION = 0.2
FOREST_MAX_BINS = 64
FEATURES = ("center_lat", "center_lon", "month", "day_of_week", "hour")

# Planning slots: months with ticket history, weekdays (Monday 0) and hours.
SLOT_MONTHS = tuple(range(1, 6))
SLOT_WEEKDAYS = tuple(range(7))
SLOT_HOURS = tuple(range(24))

# Ticket history period.
HISTORY_START = "2024-01-01"
HISTORY_END = "2024-05-31"
HISTORY_YEAR = 2024

# Local time of the ticket feed, for lateness of records.
FEED_UTC_OFFSET = "+05:30"

# Dispatch request limits.
MIN_STOPS = 2
MAX_STOPS = 5
