"""Fixed schemas of the raw input tables (DDL strings, usable with ``spark.read.schema``)."""

COMMENTS = (
    "id STRING, archived BOOLEAN, author STRING, body STRING, controversiality INT, "
    "created_utc STRING, downs INT, edited STRING, gilded INT, link_id STRING, name STRING, "
    "parent_id STRING, retrieved_on INT, score INT, score_hidden BOOLEAN, subreddit STRING, "
    "subreddit_id STRING, ups INT, month INT"
)
COMMENT_COLUMNS = [c.strip().split(" ")[0] for c in COMMENTS.split(",")]

PAGECOUNT_LINES = "file_name STRING, line STRING"
PAGECOUNTS = "hour STRING, language STRING, title STRING, views BIGINT, bytes BIGINT"

OBSERVATIONS = (
    "station STRING, date STRING, observation STRING, value INT, mflag STRING, "
    "qflag STRING, sflag STRING, obstime STRING"
)

ACCESS_LINES = "line STRING, file_name STRING"
ACCESS_LOG = "id STRING, host STRING, datetime TIMESTAMP_NTZ, path STRING, bytes BIGINT"

GRAPH_LINES = "line STRING"
EDGES = "source BIGINT, node BIGINT"

XY_MESSAGES = "msg_id BIGINT, topic STRING, arrived TIMESTAMP_NTZ, value BINARY"

COLOUR_SAMPLES = "sample_id BIGINT, R INT, G INT, B INT, word STRING, confidence STRING"

TMAX_READINGS = (
    "station STRING, date DATE, latitude FLOAT, longitude FLOAT, elevation FLOAT, tmax FLOAT"
)

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

ORDERS = (
    "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
    "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
)
