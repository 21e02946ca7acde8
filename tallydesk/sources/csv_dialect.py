"""CSV dialect for all feeds and reports: a header, doubled quotes, no trimming (RFC 4180)."""

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# With ``enforceSchema`` off, Spark checks each file's header against the schema.
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": True, "enforceSchema": False}
