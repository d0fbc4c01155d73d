"""Named jobs: each reads the feed tables from a folder and returns one result table.

Every job has the signature ``job(spark, folder) -> DataFrame``.
"""
