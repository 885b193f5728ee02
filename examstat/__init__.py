"""Spark-native analytics over national exam microdata.

The package ingests the raw extracts of one exam edition (performance lines,
course lines, item parameters, a municipality name sheet, profile records and
two registries), normalises them into an eleven-table relational model of
students, scores, answer strings, answers, items, booklets, courses,
institutions, municipalities and states, checks the model's integrity, and
answers filtering, join, ranking, distribution and psychometric questions over
it.  Everything is expressed as DataFrame plans so that Catalyst and the
adaptive executor choose the physical strategy.

Layout:

- ``sources``   readers for the raw extracts, delimited files and workbooks,
                and the model store (write, read back, ad-hoc SQL)
- ``functions`` column expressions: lenient number parsing, trimming,
                title case, code decoding
- ``operators`` reusable DataFrame operators: dense line ordinals, first and
                last row per key, exact quantiles, histograms, correlation
- ``plans``     the model build, integrity checks and every query
- ``streaming`` Structured Streaming jobs: profile upserts, running region
                scores, line quarantine, incremental model refresh
"""

from examstat.session import get_or_create_session, work_dir

__all__ = ["get_or_create_session", "work_dir"]
