"""Link analysis of wiki dumps on Spark.

Read MediaWiki XML dumps (plain, gzip or bzip2), extract and normalise the
links between pages, drop links to pages that do not exist, build in-link
and out-link tables, rank every page with a damped iterative ranking, and
report the most important pages. Every step is a DataFrame function built
from Spark's own operators.
"""
