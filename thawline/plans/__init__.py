"""Jobs: entry points that chain operators and write their results to an output directory.

Jobs never overwrite existing output, so pass a new directory. Two jobs reuse one by design: `study`
resumes in its own directory, and `deliveries` appends versions to a store. A job decorated with
`temporary_tables` drops its intermediate tables when it ends.
"""
