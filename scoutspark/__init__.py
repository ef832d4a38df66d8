"""Football scouting and transfer-market analytics on Spark.

The package cleans scraped season stat lines and squad lists, derives ages,
playing-time and scoring rates, and answers three groups of questions with
DataFrame jobs: where the scouted players are (club coverage), who leads the
rankings, and where clubs recruit from (transfer market).

Layout:

* ``functions``  - column expressions (number and date parsing, link encoding,
  league and recruitment rules); everything stays inside Spark's codegen.
* ``sources``    - table reads with declared schemas, source fallback, report
  export and versioned (atomically swapped) curated tables.
* ``operators``  - DataFrame -> DataFrame steps (cleaning, dedup, filters,
  rankings, facets, coverage, market classification, cohorts, summaries,
  data-quality checks, graph and model jobs).
* ``plans``      - end-to-end pipelines that chain operators into the curated
  tables and report sets.
* ``streaming``  - Structured Streaming jobs that keep curated tables current.
* ``jobs``       - one function per named query, taking ``(spark, base_dir)``.
"""

__all__ = ["config", "schema", "session"]
