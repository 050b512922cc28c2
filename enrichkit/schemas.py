"""Entity layouts: field names of the landed files and the type map of schema files."""

from __future__ import annotations

from pyspark.sql import types as T

# Wide impression record: the 53 comma-separated fields, in file order.
WIDE_IMPRESSION_FIELDS = [
    "Time", "UserId", "AdvertiserId", "OrderId", "LineItemId", "CreativeId",
    "CreativeVersion", "CreativeSize", "AdUnitId", "CustomTargeting", "Domain",
    "CountryId", "Country", "RegionId", "Region", "MetroId", "Metro", "CityId", "City",
    "PostalCodeId", "PostalCode", "BrowserId", "Browser", "OSId", "OS", "OSVersion",
    "BandwidthId", "BandWidth", "TimeUsec", "AudienceSegmentIds", "Product",
    "RequestedAdUnitSizes", "BandwidthGroupId", "MobileDevice", "MobileCapability",
    "MobileCarrier", "IsCompanion", "TargetedCustomCriteria", "DeviceCategory",
    "IsInterstitial", "EventTimeUsec2", "YieldGroupNames", "YieldGroupCompanyId",
    "MobileAppId", "RequestLanguage", "DealId", "DealType", "AdxAccountId",
    "SellerReservePrice", "Buyer", "Advertiser", "Anonymous", "ImpressionId",
]

# Country dimension lines: ID,CD,NAME,LOCALE,CURRENCY.
COUNTRY_FIELDS = ["CountryId", "CountryAbbrev", "CountryName", "CountryLocale", "CountryCurrency"]

# Advertiser dimension lines: ID,NAME,TYPE,COUNTRY.
ADVERTISER_FIELDS = ["AdvertiserId", "AdvertiserName", "AdvertiserType", "AdvertiserRegion"]

# HR extracts.
DEPARTMENT_FIELDS = ["dept_id", "dept_name", "dept_start_year"]
EMPLOYEE_FIELDS = ["emp_id", "emp_name", "emp_dept", "emp_country", "emp_gender",
                   "emp_birth_year", "emp_salary"]

# The five advertiser types the advertiser feed uses.
ADVERTISER_TYPES = ["House agency", "House advertiser", "Ad network", "Advertiser", "Agency"]

# Every landed table is a listing of text files, one row per line.
LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Schema files: one row per file, its path and its JSON body.
SCHEMA_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Landed tables whose layout is fixed, by table name.
LANDED_TABLE_SCHEMAS = {
    **{name: LINE_SCHEMA for name in ["impression_lines", "compact_lines", "advertiser_lines",
                                      "country_lines", "department_lines", "employee_lines",
                                      "country_docs", "text_lines"]},
    "schema_files": SCHEMA_FILES_SCHEMA,
}

# Warehouse type names of schema files mapped to Spark types (INTEGER is 64-bit).
WAREHOUSE_TYPES = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "TIMESTAMP": T.TimestampType(),
}

# Same map as DDL type names.
WAREHOUSE_TYPE_NAMES = {"STRING": "string", "INTEGER": "bigint", "TIMESTAMP": "timestamp"}

# Country and advertiser tables as the dimension loaders write them.
COUNTRY_TABLE_SCHEMA = T.StructType(
    [T.StructField("CountryId", T.LongType(), False)]
    + [T.StructField(name, T.StringType()) for name in COUNTRY_FIELDS[1:]])
ADVERTISER_TABLE_SCHEMA = T.StructType(
    [T.StructField("AdvertiserId", T.LongType(), False)]
    + [T.StructField(name, T.StringType()) for name in ADVERTISER_FIELDS[1:]])
WORD_COUNT_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


def prefixed(fields: list[str], prefix: str, sep: str = "_") -> list[str]:
    """Namespaced, lower-cased column names: ``impression_countryid``."""
    if not fields:
        raise ValueError("an empty field list would name nothing")
    return [f"{prefix}{sep}{name.lower()}" for name in fields]


def struct_from_fields(fields: list[tuple[str, str, str]]) -> T.StructType:
    """StructType from (name, warehouse type, mode) triples; REQUIRED maps to not-null."""
    out = []
    for name, wtype, mode in fields:
        key = (wtype or "").upper()
        if key not in WAREHOUSE_TYPES:
            raise ValueError(f"unsupported field type {wtype!r} for {name!r}")
        out.append(T.StructField(name, WAREHOUSE_TYPES[key], (mode or "NULLABLE").upper() != "REQUIRED"))
    return T.StructType(out)
