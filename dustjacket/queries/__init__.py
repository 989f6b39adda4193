"""Job entry points. Each takes ``(spark, folder)``, where ``folder`` contains the input tables.

Jobs write their output to a new folder in the shared scratch space. The ``*_sql`` modules define
equivalent DuckDB queries where SQL can express the job, and the tests compare the results.
"""

AREAS = (
    "catalog",
    "covers",
    "corpus",
    "search",
    "index",
    "learning",
    "streams",
    "edition_steps",
    "vector_steps",
)
