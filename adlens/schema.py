"""The typed ad log and the code tables the jobs share.

The ad log is the fact table: one row per bid-log event, 85 flat columns in the
order the raw log lines carry them.  Every other job reads it by column name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 fields of a raw log line, in line order, with their types.  The
# spellings (adppprice, uuidunknow, lomarkrate) are those of the log format.
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"),
    ("uuid", "string"), ("device", "string"), ("client", "int"),
    ("osversion", "string"), ("density", "string"), ("pw", "int"),
    ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"),
    ("isbid", "int"), ("bidprice", "double"), ("winprice", "double"),
    ("iswin", "int"), ("cur", "string"), ("rate", "double"),
    ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"),
    ("ah", "int"), ("imeimd5", "string"), ("macmd5", "string"),
    ("idfamd5", "string"), ("openudidmd5", "string"), ("androididmd5", "string"),
    ("imeisha1", "string"), ("macsha1", "string"), ("idfasha1", "string"),
    ("openudidsha1", "string"), ("androididsha1", "string"), ("uuidunknow", "string"),
    ("userid", "string"), ("iptype", "int"), ("initbidprice", "double"),
    ("adpayment", "double"), ("agentrate", "double"), ("lomarkrate", "double"),
    ("adxrate", "double"), ("title", "string"), ("keywords", "string"),
    ("tagid", "string"), ("callbackdate", "string"), ("channelid", "string"),
    ("mediatype", "int"),
]

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_FIELDS]
)

# Device id columns in user-id priority order, each with the prefix that marks
# its kind in a user id.  Plain ids come first, then their MD5, then their SHA-1.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM:"), ("mac", "MAC:"), ("openudid", "OPEN:"),
    ("androidid", "ANDROID:"), ("idfa", "IDFA:"),
    ("imeimd5", "IM5:"), ("macmd5", "MAC5:"), ("openudidmd5", "OPEN5:"),
    ("androididmd5", "ANDROID5:"), ("idfamd5", "IDFA5:"),
    ("imeisha1", "IMS1:"), ("macsha1", "MACS1:"), ("openudidsha1", "OPENS1:"),
    ("androididsha1", "ANDROIDS1:"), ("idfasha1", "IDFAS1:"),
]

# Device class labels by devicetype code: phone, tablet; anything else is other.
DEVICE_CLASSES: dict[int, str] = {1: "手机", 2: "平板"}
DEVICE_OTHER = "其他"

# Operating-system labels by client code; anything else is other.
OS_CLASSES: dict[int, str] = {1: "android", 2: "ios", 3: "wp"}
OS_OTHER = "其他"

# Tag codes.  Operating system by client code, network by exact type name,
# carrier by exact carrier name (China Mobile, China Unicom, China Telecom);
# each table ends with the code for any other value.
OS_TAGS: dict[int, str] = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_TAG_OTHER = "D00010004"
NETWORK_TAGS: dict[str, str] = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_TAG_OTHER = "D00020005"
CARRIER_TAGS: dict[str, str] = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_TAG_OTHER = "D00030004"

# Geocoder error texts that were once stored in the area cache in place of names.
AREA_CACHE_ERRORS = ("status=0", "regeocode isEmpty", "addressComponent")

# Mainland bounding box for the business-area lookup, in decimal degrees.
MAINLAND_BOX = {"min_long": 73.0, "max_long": 135.0, "min_lat": 3.0, "max_lat": 54.0}

# Base-32 alphabet of geohash cells.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
