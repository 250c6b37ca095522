"""Fixed parameters of the beverage-consumption analyses.

Everything here is a plain value: column names, pure-alcohol shares, the cutoff
year and the comparison ranges.  Operators take these as arguments, so other
data sets pass their own.
"""

from __future__ import annotations

# The seven indexed beverages with their pure-alcohol shares, in index order,
# as named in the panel tables (lower case, underscore for the space).
BEVERAGE_SHARES: tuple[tuple[str, float], ...] = (
    ("wine", 0.12),
    ("beer", 0.05),
    ("vodka", 0.40),
    ("sparkling_wine", 0.12),
    ("brandy", 0.40),
    ("cider", 0.05),
    ("liqueurs", 0.20),
)
BEVERAGES: tuple[str, ...] = tuple(name for name, _ in BEVERAGE_SHARES)

# The same seven beverages as headed in published CSV files, in index order.
# The first letter of "Сider" is the Cyrillic U+0421, as the publisher writes it.
PUBLISHED_BEVERAGES: tuple[str, ...] = (
    "Wine",
    "Beer",
    "Vodka",
    "Sparkling wine",
    "Brandy",
    "Сider",
    "Liqueurs",
)

# Header of the publisher's own total column in CSV files.
PUBLISHED_TOTAL = "Total alcohol consumption (in liters of pure alcohol per capita)"

# Header names of a published panel file, in file order, and the panel column
# each maps to.
PUBLISHED_HEADER: tuple[tuple[str, str], ...] = (
    ("Unit", "unit_id"),
    ("Region", "region"),
    ("Year", "year"),
    *zip(PUBLISHED_BEVERAGES, BEVERAGES),
    (PUBLISHED_TOTAL, "total_pure_alcohol"),
)

# Derived column name of the weighted pure-alcohol index.
INDEX_COLUMN = "pure_alcohol_consumption"

# The cutoff year: years before it are "before", it and later "after".
CUTOFF_YEAR = 2022
# Closed year ranges compared per beverage.
BEFORE_RANGE = (2017, 2021)
AFTER_RANGE = (2022, 2023)
# Years of the yearly series.
YEAR_SPAN = (2017, 2023)

# Survey volume codes that are answers, not volumes: refused and "does not know".
SURVEY_VOLUME_CODES = (-1.0, 999.0)

# Order-line volume index: column weights in order.
LINE_VOLUME_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("l_quantity", 0.4),
    ("l_extendedprice", 0.001),
    ("l_discount", 12.0),
    ("l_tax", 5.0),
)

# Supplier panel by part type: type column weights in order.
PART_TYPE_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("economy", 0.05),
    ("large", 0.40),
    ("medium", 0.20),
    ("promo", 0.12),
    ("small", 0.05),
    ("standard", 0.12),
)

# Shipment analyses use seven ship years, cut at 2000.
SHIP_CUTOFF_YEAR = 2000
SHIP_BEFORE_RANGE = (1995, 1999)
SHIP_AFTER_RANGE = (2000, 2001)

# The index weights keyed by the published CSV header names.
PUBLISHED_SHARES: tuple[tuple[str, float], ...] = tuple(
    zip(PUBLISHED_BEVERAGES, (share for _, share in BEVERAGE_SHARES)))
