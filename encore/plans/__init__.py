"""End-to-end jobs. Each takes (spark, data_dir) - a folder holding the Parquet tables - and
returns one result DataFrame; jobs with side outputs write them under the session's shared folder."""
