"""DIA proteomics quantification on Spark.

Per-run result tables of a targeted DIA extraction (peak groups, their fragments,
scores) and the assay library are joined, scored, filtered at a false discovery
rate with target-decoy q-values, rolled up to precursor intensities and merged into
a precursor-by-run matrix. Every step is a DataFrame transformation over all runs
at once: runs are a column, never a loop.
"""

__all__ = ["__version__"]

__version__ = "0.4.1"
