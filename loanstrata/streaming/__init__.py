"""Structured Streaming jobs on the servicing feed.

Messages can arrive arbitrarily late or be redelivered at any time, so no job uses a watermark:
late data is always processed. Job state therefore grows with the feed and is kept on disk,
in the job's stored tables or in RocksDB.
"""
