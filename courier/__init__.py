"""courier: Spark jobs over the data around batch-job requests.

Request envelopes routed through named channels, raw Arrow uploads, a
named-dataset catalog, manifest templates with their overrides, and the
status and pod logs of the jobs those requests start.  Every job is a
function from DataFrames (or a table folder) to a DataFrame.
"""

__version__ = "0.1.0"
