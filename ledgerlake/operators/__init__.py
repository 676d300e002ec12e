"""``DataFrame -> DataFrame`` transformations shared by batch jobs, streams and backfills."""
