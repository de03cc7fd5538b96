"""loadsmith: batch warehouse work on Spark DataFrames.

Loading XML and delimited feeds, flattening nested records, resolving dimension keys, upserting
changes into Parquet tables published as versioned snapshots, enriching customer records from
several sources by priority, and running directories of SQL checks whose results are kept with a
history.
"""
