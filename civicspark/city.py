"""City reference data: boroughs, bounding box, counties and transit routes."""

BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# Fallback value for records that can't be assigned to a borough.
CITYWIDE = "NYC"

# City bounding box in degrees (inclusive).
LATITUDES = (40.45, 40.95)
LONGITUDES = (-74.30, -73.65)

# FIPS codes for the state and for each borough's county.
STATE_FIPS = "36"
COUNTY_NAMES = {
    "005": "Bronx",
    "047": "Brooklyn",
    "061": "Manhattan",
    "081": "Queens",
    "085": "Staten Island",
}

# The subway routes that stop in each borough.
SUBWAY_ROUTES = {
    "MANHATTAN": "A B C D E F L M N Q R S W GS 1 2 3 4 5 6 7".split(),
    "BROOKLYN": "A B C D F G J L M N Q R Z FS 2 3 4 5".split(),
    "QUEENS": "A E F G J M N R W Z 7".split(),
    "BRONX": "B D 2 4 5 6".split(),
    "STATEN ISLAND": "SI SIR".split(),
}

# Maps bus route prefixes to boroughs. Express routes are assigned to Manhattan.
BUS_PREFIXES = {
    "M": "MANHATTAN",
    "BM": "MANHATTAN",
    "QM": "MANHATTAN",
    "SIM": "MANHATTAN",
    "B": "BROOKLYN",
    "Q": "QUEENS",
    "BX": "BRONX",
    "S": "STATEN ISLAND",
}

# Severity weight of each police report law category, most severe first.
SEVERITY = {"FELONY": 3, "MISDEMEANOR": 2, "VIOLATION": 1}
LAW_CATEGORIES = tuple(SEVERITY)

# The two source datasets for police reports.
INCIDENT_SOURCES = ("historic", "ytd")
