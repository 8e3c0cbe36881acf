"""gradeflow: Spark jobs for grading repaired SQL and for the analyses it is graded on.

Subpackages:

- ``sources``: declared table schemas, loading, data-quality reports and ingest jobs.
- ``functions``: column expressions (text cleanup, number rendering, JSON reading).
- ``operators``: reusable DataFrame operators (positions, hierarchy walks,
  result comparison, scoring, episode bookkeeping, sketches).
- ``plans``: end-to-end queries and jobs that read tables from a folder and
  return a DataFrame (business analyses, grading, episode reports, single
  relational operators, approximate reports, running submitted SQL).
- ``streaming``: Structured Streaming versions of the grading and ingest jobs.
"""

__all__ = ["session"]
