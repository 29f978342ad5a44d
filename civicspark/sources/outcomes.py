"""Status values that decoders use to report the outcome of parsing a document.

A decoder returns *entries*: one row per record, plus a placeholder row for each document with no
records. Records and errors are produced in a single pass, so no document is parsed twice.
"""

OUTCOME = "outcome"

RECORD = "record"
EMPTY = "empty"
UNREADABLE = "unreadable"
INVALID = "invalid"

ERROR_OUTCOMES = (UNREADABLE, INVALID)
