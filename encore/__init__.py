"""encore: batch and streaming analytics for a music-streaming service on Apache Spark.

Every job works on whole tables at once: reports, per-listener top tens, catalogue
search and profiles, entitlements, prepaid billing, comment threads, request-log
audits and validated bulk ingestion of the service's write requests.
"""

__version__ = "0.1.0"
