"""Jobs over a data folder: each reads the named tables it needs and returns a DataFrame.

Jobs that write tables take their output location as an argument; without
one they write to a new folder under the session's shared checkpoint root.
"""
