"""Fixed schemas of the tables and payloads the pipeline handles."""

from pyspark.sql import types as T

# One position report as published by the fleet API (every field nullable).
POSITION_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("course", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("navigationalStatus", T.IntegerType()),
        T.StructField("timeStamp", T.StringType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("imo", T.IntegerType()),
        T.StructField("vesselName", T.StringType()),
        T.StructField("position", POSITION_SCHEMA),
        T.StructField("destinationFromAIS", T.StringType()),
        T.StructField("etaFromAIS", T.StringType()),
        T.StructField("destination", T.StringType()),
    ]
)

# Raw landed log: message key and value as text plus the ingest time.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
    ]
)

# Records of the message topic, with the columns a Kafka source delivers.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Enriched time series per vessel: one row per accepted report.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("imo", T.IntegerType()),
        T.StructField("vesselName", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("course", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("navigationalStatus", T.StringType()),
        T.StructField("timeStamp", T.StringType()),
        T.StructField("ETA", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("current_port", T.StringType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Flat report columns after lifting the position fields (status still a code).
FLAT_REPORT_COLUMNS = [
    "imo",
    "vesselName",
    "latitude",
    "longitude",
    "course",
    "speed",
    "navigationalStatus",
    "timeStamp",
    "destinationFromAIS",
    "ETA",
    "destination",
]

# Location code list as read from its CSV file: every column is text.
LOCATION_COLUMNS = [
    "Change",
    "Country",
    "Location",
    "Name",
    "NameWoDiacritics",
    "Subdivision",
    "Status",
    "Function",
    "Date",
    "IATA",
    "Coordinates",
    "Remarks",
]
LOCATION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOCATION_COLUMNS])

# Port list document: only these four keys are used.
PORT_SCHEMA = T.StructType(
    [
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("LONGITUDE", T.DoubleType()),
        T.StructField("CITY", T.StringType()),
        T.StructField("COUNTRY", T.StringType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

PORT_LIST_SCHEMA = T.StructType([*PORT_SCHEMA.fields, T.StructField("HARBOR_SIZE", T.StringType())])

# Stored tables by name. Reading with a known schema skips schema inference.
TABLE_SCHEMAS = {
    "api_snapshots": SNAPSHOT_SCHEMA,
    "vessel_messages": MESSAGE_SCHEMA,
    "bronze_reports": BRONZE_SCHEMA,
    "position_history": SILVER_SCHEMA,
    "locations": LOCATION_SCHEMA,
    "ports": PORT_LIST_SCHEMA,
}

# Silver under the compatibility rule, one batch per day of arrival.
# Bronze without repeats: what was sent, when, and where it was written.
LANDED_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("batch", T.LongType()),
    T.StructField("sent_day", T.DateType()),
])

DAILY_SILVER_SCHEMA = T.StructType([
    T.StructField("batch_day", T.DateType()), *SILVER_SCHEMA.fields, T.StructField("distance_km", T.DoubleType()),
])

# What is known of each report's first sending: changes that add up, by the days of report and sending.
NEWS_SCHEMA = T.StructType([
    T.StructField("imo", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("news", T.IntegerType()),
    T.StructField("batch", T.LongType()),
    T.StructField("sent_day", T.DateType()),
    T.StructField("event_day", T.DateType()),
])

# Alerts for vessels without news, as a log of changes.
ALERT_LOG_SCHEMA = T.StructType([
    T.StructField("imo", T.IntegerType()),
    T.StructField("last_news", T.TimestampType()),
    T.StructField("raised_at", T.TimestampType()),
    T.StructField("cleared_at", T.TimestampType()),
    T.StructField("withdrawn", T.BooleanType()),
    T.StructField("batch", T.LongType()),
])

# The latest sending time that each batch of a stream has seen.
CLOCK_SCHEMA = T.StructType([T.StructField("now", T.TimestampType()), T.StructField("batch", T.LongType())])
