"""planktide: plankton survey records to harmonised long-form abundance tables on Spark.

Every transformation is a DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst plans, prunes and pushes filters down across the whole job.
"""

__version__ = "0.1.0"
