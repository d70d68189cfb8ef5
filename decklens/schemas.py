"""Explicit schemas of the input tables and of the stored tables."""

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()

DECK_SUBMISSIONS = T.StructType([
    T.StructField("submission_id", L), T.StructField("channel", S), T.StructField("payload", S),
    T.StructField("source_raw", S), T.StructField("time_raw", S), T.StructField("uploader", S),
    T.StructField("received_at", T.TimestampType()),
])

UPLOAD_FILES = T.StructType([
    T.StructField("path", S), T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", L), T.StructField("content", T.BinaryType()),
])

REPLAY_DOCUMENTS = T.StructType([T.StructField("doc_id", L), T.StructField("body", S)])

CARD_DATAS = T.StructType([T.StructField(n, L) for n in
                           ["id", "ot", "alias", "setcode", "type", "atk", "def", "level", "race",
                            "attribute", "category"]])

CARD_TEXTS = T.StructType([
    T.StructField("locale", S), T.StructField("id", L), T.StructField("name", S),
    T.StructField("description", S),
])

STRING_RESOURCE_LINES = T.StructType([
    T.StructField("resource", S), T.StructField("line_no", T.IntegerType()), T.StructField("line", S),
])

USAGE_REQUESTS = T.StructType([
    T.StructField("request_id", L), T.StructField("kind", S), T.StructField("card_raw", S),
    T.StructField("period_raw", S), T.StructField("source_raw", S), T.StructField("category_raw", S),
    T.StructField("time_raw", S), T.StructField("requested_at", T.TimestampType()),
])

SEARCH_TERMS = T.StructType([
    T.StructField("term_id", L), T.StructField("target", S), T.StructField("term", S),
])

CARD_LIST = T.ArrayType(L)
DECK_STRUCT = T.StructType([
    T.StructField("main", CARD_LIST), T.StructField("side", CARD_LIST), T.StructField("ex", CARD_LIST),
])

REPLAY_HEADER = T.StructType([T.StructField(n, L) for n in
                              ["id", "version", "flag", "seed", "data_size", "hash"]]
                             + [T.StructField("props", T.BinaryType())])

REPLAYS = T.StructType([
    T.StructField("replay_id", S), T.StructField("header", REPLAY_HEADER),
    T.StructField("host_name", S), T.StructField("client_name", S),
    T.StructField("host_tag_name", S), T.StructField("client_tag_name", S),
    T.StructField("host_deck", DECK_STRUCT), T.StructField("client_deck", DECK_STRUCT),
    T.StructField("host_tag_deck", DECK_STRUCT), T.StructField("client_tag_deck", DECK_STRUCT),
    T.StructField("start_lp", L), T.StructField("start_hand", L), T.StructField("draw_count", L),
    T.StructField("opt", L), T.StructField("file_position", S), T.StructField("birth_time", T.TimestampType()),
])

MEASURES = ["frequency", "numbers", "put_one", "put_two", "put_three"]

CARD_USAGE_DAILY = T.StructType(
    [T.StructField("card_id", L), T.StructField("category", S), T.StructField("day", T.DateType()),
     T.StructField("source", S)] + [T.StructField(m, L) for m in MEASURES])

DECK_COUNTS_DAILY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("source", S), T.StructField("deck_count", L),
])
