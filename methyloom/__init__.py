"""methyloom: DNA-methylation array analytics as Spark DataFrame jobs.

Raw scanner records, clinical sample sheets and long-format beta tables go
through sheet linking, quality control, normalisation, imputation, feature
selection, splitting, age and cell-mix estimates and model fitting.  Every
step is a function from DataFrames to DataFrames, so a cohort is never
limited by the memory of one machine.
"""

__all__ = ["session"]
