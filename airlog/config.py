"""Fixed layouts and run parameters of the airing-log pipeline.

Everything the weekly job would otherwise hard-code lives here: the vendor header
map, the 38-column feed layout, the 43-column report layout, the file-size limits,
the overnight blackout and the example report week.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Vendor header name -> conformed feed column, in the vendor's column order.
# The layout writes '/', '-' and spaces in names as '_' (BuyFm_To, ISCI_ADID_Title)
# so that every column is usable in SQL without quoting.
VENDOR_HEADER_MAP: dict[str, str] = {
    "Agency": "Agency",
    "Advertiser": "Advertiser",
    "Product": "Product",
    "Estimate": "Estimate",
    "Market Code": "MarketCode",
    "Market Rank": "MktRank",
    "Market": "Market",
    "Network": "Network",
    "Station": "Station",
    "Media Type": "Medium",
    "Week Of": "WeekOf",
    "Type of Demographic": "DemoOrder",
    "Demographic": "demo",
    "Buy Rotation": "BuyRotation",
    "Buy Time Period": "BuyFm_To",
    "Buy Prg Name": "BuyPgmName",
    "Spot Length": "LengthOfSpot",
    "ISCI in Buy": "BuyCommercial",
    "Buy Dayprt": "BuyDayPart",
    "Air Date": "AirDate",
    "Air Day": "AirDay",
    "Air Time": "AirTime",
    "ISCI Length": "DurationCml",
    "Air ISCI": "AirISCI",
    "Cmml Title": "ISCI_ADID_Title",
    "Aired Prg Name": "AirProgram",
    "Est Ratings": "EstRatings",
    "Act Ratings": "ActRatings",
    "Act Impression": "ActImpression",
    "Rtg Source": "RtgSource",
    "Buy Count": "BuyCount",
    "Air Count": "AirCount",
    "Air Detected Event": "AirDetectedEvent",
    # Optional columns that some vendors add; they keep their own names.
    "ActRatingDisply": "ActRatingDisply",
    "NationalMktCount": "NationalMktCount",
    "NationalMktMin": "NationalMktMin",
    "ActImpressionDisplay": "ActImpressionDisplay",
    "ReportFlag": "ReportFlag",
}

# The 38-column conformed feed layout, in order.
FEED_COLUMNS: list[str] = list(dict.fromkeys(VENDOR_HEADER_MAP.values()))

# Header name -> layout column for reading files.  Renaming leaves unknown names as
# they are, so a header that already uses a layout name (``MarketCode``) provides
# that column too; with ``Market Code`` beside it the two collide.  The layout names
# with '-' and '/' are accepted in their original spelling as well.
HEADER_MAP: dict[str, str] = {
    **VENDOR_HEADER_MAP,
    **{c: c for c in FEED_COLUMNS},
    "BuyFm-To": "BuyFm_To",
    "ISCI/ADID Title": "ISCI_ADID_Title",
}

# Columns of the stored feed-line table (one column per vendor field, in vendor order).
# They line up one-to-one with the first 33 layout columns.
LINE_FIELDS: list[str] = [
    "agency", "advertiser", "product", "estimate", "market_code", "market_rank",
    "market", "network", "station", "media_type", "week_of", "demo_type",
    "demographic", "buy_rotation", "buy_time_period", "buy_program", "spot_length",
    "buy_isci", "buy_daypart", "air_date", "air_day", "air_time", "isci_length",
    "air_isci", "cmml_title", "aired_program", "est_ratings", "act_ratings",
    "act_impression", "rating_source", "buy_count", "air_count", "air_detected_event",
]
LINE_TO_FEED: dict[str, str] = dict(zip(LINE_FIELDS, FEED_COLUMNS[:33]))
OPTIONAL_FEED_COLUMNS: list[str] = FEED_COLUMNS[33:]

# Feed columns read as numbers once a stage needs them.
NUMERIC_FEED_COLUMNS: list[str] = ["MktRank", "AirCount", "ActRatings", "ActImpression", "DurationCml"]

# The 43-column station report, in order, with Spark SQL types.
REPORT_SCHEMA: list[tuple[str, str]] = [
    ("AirTime", "string"), ("Rank", "string"), ("Market", "string"), ("Station", "string"),
    ("Affiliation", "string"), ("Owner", "string"), ("Agency", "string"), ("Product", "string"),
    ("ActRatings", "double"), ("DEMO", "string"), ("AirProgram", "string"),
    ("ActImpression", "double"), ("AirISCI", "string"), ("ISCI_ADID_Title", "string"),
    ("Daypart", "string"), ("DurationCml", "double"), ("AirDate", "date"),
    ("AirCount", "double"), ("RtgSource", "string"), ("WeekOf", "string"),
    ("Designation", "string"), ("AirDay", "string"), ("Translation", "string"),
    ("Weekbreak", "string"), ("DayNum", "bigint"), ("DemoOrder", "string"),
    ("DAY_HH", "double"), ("MKT_Type", "string"), ("STA_Type", "string"),
    ("M_F_length", "double"),
    ("AD25_54EST_RTG_", "double"), ("HHEST_RTG_", "double"), ("AD25_54EST_IMP", "double"),
    ("HH_UE", "double"), ("HHEST_IMP", "double"), ("AD25_54UE", "double"),
    ("HHEST_RTG", "double"), ("AD25_54EST_RTG", "double"), ("HH_RTG_F", "double"),
    ("AD25_54_RTG_F", "double"),
    ("TIMP", "double"), ("Length_in_Min", "double"), ("TRP", "double"),
]
REPORT_COLUMNS: list[str] = [name for name, _ in REPORT_SCHEMA]

# Report measures that the vendor never fills; they are always 0.0.
PLACEHOLDER_MEASURES: list[str] = [
    "DAY_HH", "AD25_54EST_RTG_", "HHEST_RTG_", "AD25_54EST_IMP", "HH_UE", "HHEST_IMP",
    "AD25_54UE", "HHEST_RTG", "AD25_54EST_RTG", "HH_RTG_F", "AD25_54_RTG_F",
]

# The nine dashboard slicers: filter name -> report column.
DASHBOARD_FILTERS: dict[str, str] = {
    "affiliation": "Affiliation", "demo": "DEMO", "sta_type": "STA_Type",
    "owner": "Owner", "daypart": "Daypart", "air_isci": "AirISCI",
    "market": "Market", "product": "Product", "station": "Station",
}

# A spot is one airing; the feed repeats it once per audience demo.
SPOT_KEY: list[str] = ["Station", "AirDate", "AirTime", "Product"]

FEED_NAME_GLOB = "S_All_6_*.txt"   # vendor feed file names
MIN_READ_BYTES = 400               # files of this size or less hold a header only
STUB_MAX_BYTES = 500               # files up to this size may be stubs
BATCH_WINDOW_SECONDS = 86_400      # a delivery batch spans one day back from the newest file
BLACKOUT_SECONDS = (7_200, 21_599)  # 02:00:00-05:59:59, dropped from the weekly report
NO_VALUE = "(none)"                # dashboard label for an empty or NULL pivot value

# Largest lookup (in rows) that joins by broadcast; bigger ones use a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


@dataclass(frozen=True)
class ReportWeek:
    """An inclusive air-date window, normally Monday to Sunday."""

    start: _dt.date
    end: _dt.date

    @staticmethod
    def of_monday(monday: _dt.date) -> "ReportWeek":
        return ReportWeek(monday, monday + _dt.timedelta(days=6))

    @property
    def file_name(self) -> str:
        """The name of the window's report file, from its first and last day: ``station_report_02.23-01.csv``."""
        return f"station_report_{self.start:%m.%d}-{self.end:%d}.csv"


# The example week that the registered jobs report on.
DEFAULT_WEEK = ReportWeek(_dt.date(2026, 2, 2), _dt.date(2026, 2, 8))
# The span of weeks covered by the backfill job (Mondays, inclusive).
BACKFILL_FIRST_MONDAY = _dt.date(2026, 1, 5)
BACKFILL_LAST_MONDAY = _dt.date(2026, 3, 23)
