"""Column expressions: hashing, risk rules, message codecs, notification text.

Everything here is a built-in Spark expression, evaluated on the executors
inside generated code; nothing calls back into Python per row.
"""
