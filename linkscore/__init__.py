"""linkscore: link analysis of large directed graphs on Spark.

Reads edge lists from text or tables, validates them, builds degree,
adjacency and transition-matrix tables, and ranks vertices by damped power
iteration.  Every step is a DataFrame operation on built-in Spark functions.
"""

__version__ = "0.1.0"
