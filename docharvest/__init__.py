"""docharvest: documentation and release-feed crawling jobs on Spark.

Jobs turn a crawler's raw tables (page fetches, release API responses, usage
profiles, crawl targets, snapshot listings) into answers: library versions
per runtime release, release-note digests, release cadence and function
coverage.  See README.md for the list of jobs.
"""

import sys

from pyspark import cloudpickle

# Executors need the extraction helpers that run inside Python UDFs.  Pickling
# this package by value ships that code with each task, so jobs also run on a
# cluster where only the driver has the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
