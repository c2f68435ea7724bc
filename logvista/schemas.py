"""Declared schemas: broker envelope, JSON payloads and stored tables.

Nothing is inferred. Payload schemas read every field with the type the
stored table needs; a field of the wrong JSON type becomes NULL (the rest of
the object is kept) and is then replaced by its default.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()

# One broker message as captured from a topic.
BROKER_MESSAGE = T.StructType([
    T.StructField("topic", S), T.StructField("kafka_partition", I),
    T.StructField("kafka_offset", L), T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("source", S), T.StructField("value", S),
])

# Header objects are read as name -> raw JSON text so that source order and
# repeated names survive; each value is then read as a list of strings.
HEADER_MAP = T.MapType(S, S)
HEADER_LIST = T.ArrayType(T.StructType([
    T.StructField("name", S), T.StructField("values", T.ArrayType(S)),
]))

ACCESS_LINE = T.StructType([
    T.StructField("msg", S), T.StructField("ts", D), T.StructField("duration", D),
    T.StructField("user_id", S), T.StructField("status", D), T.StructField("size", D),
    T.StructField("request", T.StructType([
        T.StructField("remote_addr", S), T.StructField("proto", S), T.StructField("method", S),
        T.StructField("host", S), T.StructField("uri", S), T.StructField("headers", HEADER_MAP),
    ])),
    T.StructField("resp_headers", HEADER_MAP),
])

APP_MESSAGE = T.StructType([
    T.StructField("time", T.ArrayType(L)),
    T.StructField("app", T.StructType([T.StructField("path", S), T.StructField("version", S)])),
    T.StructField("request_id", S), T.StructField("message", S), T.StructField("logseq", L),
])

SYSTEM_MESSAGE = T.StructType([
    T.StructField("host", S), T.StructField("pid", I), T.StructField("tid", S),
    T.StructField("ts", D), T.StructField("name", S), T.StructField("target", S),
    T.StructField("level", S), T.StructField("module_path", S), T.StructField("file", S),
    T.StructField("line", I), T.StructField("fields", T.MapType(S, S)), T.StructField("span_id", S),
])

# A schema no JSON object can fail: only text that is not a JSON object sets
# the corrupt-record column.
JSON_OBJECT_PROBE = T.StructType([
    T.StructField("_probe", S), T.StructField("_corrupt_record", S),
])

CORRUPT = "_corrupt_record"


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    """The payload schema plus the column ``from_json`` fills with text it could not read fully."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, S)])


ACCESS_COLUMNS = ["ts", "duration", "user_id", "status", "size", "remote_addr", "proto",
                  "method", "host", "uri", "req_headers", "resp_headers"]
APP_COLUMNS = ["ts", "apppath", "appversion", "request_id", "message", "logseq"]
SYSTEM_COLUMNS = ["host", "pid", "tid", "ts", "name", "target", "level", "module_path",
                  "file", "line", "fields", "span_id"]

REQUEST_INFO_COLUMNS = ["ts", "duration", "user_id", "status", "size", "ip", "proto", "method",
                        "host", "uri", "cfip", "cfcountry", "ua", "referrer", "origin",
                        "request_id", "req_headers", "resp_headers"]

# The ten columns of a city blocks CSV file, in file order.
GEO_BLOCKS_CSV = T.StructType([
    T.StructField("network", S), T.StructField("geoname_id", L),
    T.StructField("registered_country_geoname_id", L),
    T.StructField("represented_country_geoname_id", L),
    T.StructField("is_anonymous_proxy", T.ShortType()),
    T.StructField("is_satellite_provider", T.ShortType()),
    T.StructField("postal_code", S), T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()), T.StructField("accuracy_radius", L),
])

# The fourteen columns of a localized city locations CSV file, in file order.
GEO_LOCATIONS_CSV = T.StructType([
    T.StructField("geoname_id", L), T.StructField("locale_code", S),
    T.StructField("continent_code", S), T.StructField("continent_name", S),
    T.StructField("country_iso_code", S), T.StructField("country_name", S),
    T.StructField("subdivision_1_iso_code", S), T.StructField("subdivision_1_name", S),
    T.StructField("subdivision_2_iso_code", S), T.StructField("subdivision_2_name", S),
    T.StructField("city_name", S), T.StructField("metro_code", S), T.StructField("time_zone", S),
    T.StructField("is_in_european_union", T.ShortType()),
])

LOCATION_COLUMNS = [f.name for f in GEO_LOCATIONS_CSV.fields]

NOTE_COLUMNS = ["note_id", "parent_note_id", "title", "note_type", "mime", "content",
                "is_protected", "is_deleted", "date_modified"]

# Stored tables of the three log kinds.
ACCESS_TABLE = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("duration", D),
    T.StructField("user_id", S), T.StructField("status", I), T.StructField("size", L),
    T.StructField("remote_addr", S), T.StructField("proto", S), T.StructField("method", S),
    T.StructField("host", S), T.StructField("uri", S),
    T.StructField("req_headers", HEADER_LIST), T.StructField("resp_headers", HEADER_LIST),
])
APP_TABLE = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("apppath", S),
    T.StructField("appversion", S), T.StructField("request_id", S),
    T.StructField("message", S), T.StructField("logseq", L),
])
SYSTEM_TABLE = T.StructType([
    T.StructField("host", S), T.StructField("pid", I), T.StructField("tid", S),
    T.StructField("ts", T.TimestampType()), T.StructField("name", S), T.StructField("target", S),
    T.StructField("level", S), T.StructField("module_path", S), T.StructField("file", S),
    T.StructField("line", I), T.StructField("fields", T.MapType(S, S)), T.StructField("span_id", S),
])
