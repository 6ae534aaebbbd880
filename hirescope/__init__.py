"""hirescope: job-market analytics on Spark.

Raw postings, companies and their child tables are cleaned into eight curated tables, audited
against their declared keys and limits, and turned into dashboard reports and further analyses,
all as DataFrame jobs that Spark plans and distributes.
"""

__version__ = "0.1.0"
