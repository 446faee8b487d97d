"""Jobs over named tables: each takes a session and a folder of tables and
returns a DataFrame. Jobs that write state use fresh folders under the
session's checkpoint root."""
