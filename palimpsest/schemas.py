"""Declared schemas of the master tables.  Jobs never infer schemas."""

import json

from pyspark.sql import types as T

CONTRIBUTOR = T.StructType([
    T.StructField("r_username", T.StringType()),
    T.StructField("r_contributor_id", T.LongType()),
    T.StructField("r_contributor_ip", T.StringType()),
])

TEXT = T.StructType([
    T.StructField("r_text_id", T.LongType()),
    T.StructField("r_text_bytes", T.LongType()),
])

REVISION = T.StructType([
    T.StructField("r_id", T.LongType()),
    T.StructField("r_parent_id", T.LongType()),
    T.StructField("r_timestamp", T.StringType()),
    T.StructField("r_contributor", CONTRIBUTOR),
    T.StructField("r_minor", T.StringType()),
    T.StructField("r_comment", T.StringType()),
    T.StructField("r_model", T.StringType()),
    T.StructField("r_format", T.StringType()),
    T.StructField("r_text", TEXT),
    T.StructField("r_sha1", T.StringType()),
])

# One row per page and dump; revisions in document (= r_id) order.
HISTORY = T.StructType([
    T.StructField("p_title", T.StringType()),
    T.StructField("p_namespace", T.LongType()),
    T.StructField("p_id", T.LongType()),
    T.StructField("p_revisions", T.ArrayType(REVISION)),
])

# One row per link and dump.
LINK = T.StructType([
    T.StructField("pl_from", T.LongType()),
    T.StructField("pl_namespace", T.LongType()),
    T.StructField("pl_title", T.StringType()),
    T.StructField("pl_from_namespace", T.LongType()),
])



def _optional(kind: str) -> list[str]:
    return ["null", kind]


# The masters' Avro schemas: a field that isn't optional must have a value.
HISTORY_AVRO = json.dumps({
    "type": "record", "name": "History", "fields": [
        {"name": "p_title", "type": "string"},
        {"name": "p_namespace", "type": "long"},
        {"name": "p_id", "type": "long"},
        {"name": "p_revisions", "type": {"type": "array", "items": {
            "type": "record", "name": "revision", "fields": [
                {"name": "r_id", "type": "long"},
                {"name": "r_parent_id", "type": _optional("long")},
                {"name": "r_timestamp", "type": "string"},
                {"name": "r_contributor", "type": {"type": "record", "name": "Contribution", "fields": [
                    {"name": "r_username", "type": _optional("string")},
                    {"name": "r_contributor_id", "type": _optional("long")},
                    {"name": "r_contributor_ip", "type": _optional("string")}]}},
                {"name": "r_minor", "type": _optional("string")},
                {"name": "r_comment", "type": _optional("string")},
                {"name": "r_model", "type": _optional("string")},
                {"name": "r_format", "type": _optional("string")},
                {"name": "r_text", "type": {"type": "record", "name": "Text", "fields": [
                    {"name": "r_text_id", "type": _optional("long")},
                    {"name": "r_text_bytes", "type": _optional("long")}]}},
                {"name": "r_sha1", "type": _optional("string")}]}}}]})
LINK_AVRO = json.dumps({
    "type": "record", "name": "pagelink", "fields": [
        {"name": "pl_from", "type": "long"},
        {"name": "pl_namespace", "type": "long"},
        {"name": "pl_title", "type": "string"},
        {"name": "pl_from_namespace", "type": "long"}]})


def with_partitions(schema: T.StructType) -> T.StructType:
    """``schema`` followed by the string partition columns wiki and dump."""
    return T.StructType(list(schema.fields) + [
        T.StructField("wiki", T.StringType()),
        T.StructField("dump", T.StringType()),
    ])


HISTORY_MASTER = with_partitions(HISTORY)
LINK_MASTER = with_partitions(LINK)

# Change-feed and group times are wall-clock UTC without a zone.
CHANGE = T.StructType([
    T.StructField("rc_id", T.LongType()),
    T.StructField("rc_timestamp", T.TimestampNTZType()),
    T.StructField("rc_received", T.TimestampNTZType()),
    T.StructField("rc_type", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_namespace", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("rev_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_ip", T.StringType()),
    T.StructField("minor", T.BooleanType()),
    T.StructField("comment", T.StringType()),
    T.StructField("old_len", T.LongType()),
    T.StructField("new_len", T.LongType()),
    T.StructField("sha1", T.StringType()),
])

USER_GROUP = T.StructType([
    T.StructField("ug_user", T.LongType()),
    T.StructField("ug_group", T.StringType()),
    T.StructField("ug_expiry", T.TimestampNTZType()),
])

RAW_HISTORY = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("xml", T.StringType()),
])

RAW_LINKS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])
