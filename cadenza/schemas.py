"""Declared schemas of the raw inputs and of the staging tables.

Every scan uses one of these instead of inference, so a file with a stray type
cannot silently change a column.
"""

from pyspark.sql.types import (
    DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _fields(*spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# Listening log: one row per logged event, with the file it arrived in.
PLAY_LOG = _fields(
    ("log_file", StringType()),
    ("artist", StringType()),
    ("auth", StringType()),
    ("firstName", StringType()),
    ("gender", StringType()),
    ("itemInSession", IntegerType()),
    ("lastName", StringType()),
    ("length", DoubleType()),
    ("level", StringType()),
    ("location", StringType()),
    ("method", StringType()),
    ("page", StringType()),
    ("registration", DecimalType(18, 0)),
    ("sessionId", LongType()),
    ("song", StringType()),
    ("status", IntegerType()),
    ("ts", LongType()),
    ("userAgent", StringType()),
    ("userId", StringType()),
)

EVENT_COLUMNS = [f.name for f in PLAY_LOG.fields if f.name != "log_file"]

# Song catalogue: one row per song record, with its file and position in it.
SONG_CATALOG = _fields(
    ("song_file", StringType()),
    ("record_no", IntegerType()),
    ("num_songs", IntegerType()),
    ("artist_id", StringType()),
    ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()),
    ("artist_location", StringType()),
    ("artist_name", StringType()),
    ("song_id", StringType()),
    ("title", StringType()),
    ("duration", DoubleType()),
    ("year", IntegerType()),
)

SONG_RECORD_COLUMNS = [f.name for f in SONG_CATALOG.fields if f.name not in ("song_file", "record_no")]

# A song record as it appears in a JSON catalogue delivery.
SONG_RECORD_JSON = _fields(
    ("num_songs", IntegerType()),
    ("artist_id", StringType()),
    ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()),
    ("artist_location", StringType()),
    ("artist_name", StringType()),
    ("song_id", StringType()),
    ("title", StringType()),
    ("duration", DoubleType()),
    ("year", IntegerType()),
)

# Raw text inputs: one row per physical line of a delivered file.
TEXT_LINES = _fields(
    ("file_path", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

USER_DIM = _fields(
    ("user_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("level", StringType()),
)

LOAD_COMMITS = _fields(
    ("log_file", StringType()),
    ("started_at", TimestampType()),
    ("committed_at", TimestampType()),
)

# The daily CSV export: the log's event fields without userAgent, all text.
CSV_EVENT_FIELDS = [c for c in EVENT_COLUMNS if c != "userAgent"]
CSV_EVENT = _fields(*[(c, StringType()) for c in CSV_EVENT_FIELDS])

# The narrow play extract of the serving profile, all text, in this order.
EXTRACT_FIELDS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                  "level", "location", "sessionId", "song", "userId"]
EXTRACT = _fields(*[(c, StringType()) for c in EXTRACT_FIELDS])

# Warehouse staging tables: the event log with the session held as double,
# and the song records without their file columns.
STAGING_EVENTS = _fields(
    ("artist", StringType()),
    ("auth", StringType()),
    ("firstName", StringType()),
    ("gender", StringType()),
    ("itemInSession", IntegerType()),
    ("lastName", StringType()),
    ("length", DoubleType()),
    ("level", StringType()),
    ("location", StringType()),
    ("method", StringType()),
    ("page", StringType()),
    ("registration", DecimalType(18, 0)),
    ("sessionId", DoubleType()),
    ("song", StringType()),
    ("status", IntegerType()),
    ("ts", LongType()),
    ("userAgent", StringType()),
    ("userId", StringType()),
)
STAGING_SONGS = SONG_RECORD_JSON

INPUT_SCHEMAS = {
    "play_log": PLAY_LOG,
    "song_catalog": SONG_CATALOG,
    "song_drop_lines": TEXT_LINES,
    "activity_csv_lines": TEXT_LINES,
    "user_dim_prior": USER_DIM,
    "load_commits": LOAD_COMMITS,
}
