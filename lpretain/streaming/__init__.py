"""Structured Streaming jobs over landed files.

Both jobs read a folder of landed Parquet files with a declared schema,
keep a checkpoint so each file is read once, and write each micro-batch
into its own sub-folder with overwrite, so a batch redone after a stop
replaces its own partial output instead of duplicating it.
"""
