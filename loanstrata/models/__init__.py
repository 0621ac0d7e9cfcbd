"""Default, recovery and borrower segmentation models.

Models are fitted with Spark MLlib and stored as small, human-readable tables. Scoring is a plain column
expression, so the same saved model works for both batch and streaming jobs.
"""
